"""Operators on vectors and web pages, against brute force and round trips. Pages are made up for the tests."""

import gzip
import hashlib
import math
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest

from tablecraft.llm import components, html_text, vector_dedup, warc

VECTORS = "vec_id long, embedding array<float>, n_links string"


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = chain + star + [(1, 2), (2, 3), (3, 1), (5, 5), (None, 4), (2, 1)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {1: 1, 2: 1, 3: 1}
    assert found == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_links(rows, least):
    usable = {i: np.array(v, float) for i, v in rows
              if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    near = {i: [j for j, b in usable.items() if j != i and len(a) == len(b)
                and a @ b / math.sqrt((a @ a) * (b @ b)) >= least] for i, a in usable.items()}
    reach = {i: i for i, _ in rows}
    for _ in rows:
        reach = {i: min([reach[i]] + [reach[j] for j in near.get(i, [])]) for i in reach}
    return {i: (len(near.get(i, [])), reach[i]) for i, _ in rows}


def test_vector_links(spark):
    random = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        centre = random.normal(size=64)
        for noise in (0, 0.1, 0.15, 0.2):
            rows.append((len(rows), np.float32(centre + noise * random.normal(size=64)).tolist()))
    rows += [(1000 + i, rows[3][1]) for i in range(700)]
    nan = float("nan")
    rows += [(2000, None), (2001, [0.0] * 64), (2002, [nan] + [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, []),
             (2005, [math.inf] * 64), (2006, [1.0, 2.0, 3.0]), (2007, [2.0, 4.0, 6.0]), (2008, rows[5][1][:63])]
    expected = brute_links(rows, 0.95)
    found = vector_dedup.link_vectors(spark.createDataFrame([(*r, "x") for r in rows], VECTORS)).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)
    assert all(links[i][0] <= n for i, (n, _) in expected.items()), "no link below the smallest cosine"
    assert sum(n for n, _ in links.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert links[1000] == expected[1000] and all(links[i] == (0, i) for i in range(2000, 2006))
    assert vector_dedup.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_different_vectors_find_their_neighbour(spark):
    """Pairs of different vectors at a cosine just above the smallest, all other vectors far away."""
    random = np.random.default_rng(8)
    one, off = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random.normal(size=(2, 1500, 64)))
    off -= (one * off).sum(axis=1, keepdims=True) * one
    two = 0.951 * one + math.sqrt(1 - 0.951 ** 2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    rows = [(i, v, "x") for i, v in enumerate(np.float32(np.concatenate([one, two])).tolist())]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sum(r.n_links == 1 and r.component_id == r.vec_id % 1500 for r in found) >= 0.99 * len(rows)


def test_large_filters_are_compared_in_blocks(spark):
    """One tight cluster of different vectors, larger than a block, in which all are linked."""
    random = np.random.default_rng(6)
    centre = random.normal(size=32)
    rows = [(i, np.float32(centre + 0.05 * random.normal(size=32)).tolist(), "x") for i in range(1500)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(1499, 0)}


def test_recall_over_all_embeddings(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    true = int((vectors @ vectors.T >= 0.95).sum()) - len(rows)
    found = sum(r.n_links for r in vector_dedup.run_vector_dedup(spark, mid_dir).collect())
    assert 0.9 * true <= found <= true


# Web archives

PAGES = "page_id long, url string, html string, record_type string"


def test_archived_pages_come_back(spark, tmp_path):
    big = "<p>line\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n" + "é" * 800 + "\n\n"
    pages = {1: big, 2: big, 3: big, 4: "short", 5: "short", 6: None, 7: "", 8: "x" * 1000, 9: "x" * 999, 10: "\n", 11:
             "ends in cr\r", 12: "é" * 100_000}
    rows = [(i, None if i == 4 else f"http://a.example/{i}\r\nInjected: 1", h, "x") for i, h in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    assert Counter(r.record_type for r in records.collect()) == {"request": 12, "metadata": 12, "response": 10, "revisit": 2}
    found = warc.captures(records)
    payloads = {r.response.target_uri: bytes(r.response.payload) for r in found.collect()}
    assert payloads["http://a.example/3 Injected: 1"] == big.encode() and payloads["http://a.example/1 Injected: 1"] == b""
    report = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(found).collect()}
    for i, page in pages.items():
        data = (page or "").encode()
        kind = ("revisit", 3) if i in (1, 2) else ("response", None)
        assert report[i] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_repeated_and_null_page_ids_all_come_back(spark, tmp_path):
    big = "x" * 2000
    rows = [(1, "u", "a"), (1, "u", "b"), (1, "v", "b"), (1, "u", "a"), (2, "u", big), (2, "u", big), (2, "v", big),
            (3, "u", "c"), (None, "u", big), (None, None, None), (None, None, None), (None, "u", "d")]
    warc.write_archives(spark.createDataFrame([(*r, "x") for r in rows], PAGES), str(tmp_path / "w"))
    found = warc.archived_pages(warc.captures(warc.read_records(spark, str(tmp_path / "w")))).collect()
    digests = Counter((i, hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows)
    assert Counter((r.page_id, r.payload_digest) for r in found) == digests
    assert Counter((r.record_type, r.refers_to) for r in found) == {("response", None): 9, ("revisit", 2): 3}


def test_many_equal_pages_are_numbered_in_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RUN_ROWS", 3)
    rows = [(1, "u", "same")] * 10 + [(None, None, None)] * 4 + [(2, "u", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = [r.page_id for r in warc.archived_pages(warc.captures(warc.read_records(spark, str(tmp_path / "w")))).collect()]
    assert (found.count(1), found.count(None), found.count(2)) == (10, 4, 1)


def test_records_of_any_order_and_file_make_a_capture(spark, tmp_path):
    def record(kind, name, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    first = [record("request", "q1", b"GET /\r\n\r\n", "WARC-Concurrent-To: <r1>", http),
             record("response", "r2", b"HTTP/1.1 200 OK\r\n\r\n\x00\xff\nraw", http), record("warcinfo", "i", b"")]
    second = [record("response", "r1", b"HTTP/1.1 200 OK\r\n\r\nbody", http),
              record("metadata", "m2", b"a: b", "WARC-Concurrent-To: <r2>"),
              record("request", "lost", b"", "WARC-Concurrent-To: <r3>"), record("response", "cut", b"12345")[:-7]]
    for name, records in (("a.warc.gz", first), ("b.warc.gz", second)):
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))
    found = {r.response.record_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(found) == {"<r1>", "<r2>"}
    assert found["<r1>"].request.record_id == "<q1>" and found["<r1>"].metadata is None
    assert bytes(found["<r2>"].response.payload) == b"\x00\xff\nraw" and bytes(found["<r2>"].metadata.payload) == b"a: b"


def test_no_pages_make_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert warc.archived_pages(warc.captures(warc.read_records(spark, str(tmp_path / "w")))).count() == 0


# Visible text

@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("a < b and <b>c</b>d", "a < b and cd"),
    ("<p>One  two<br>three<p>Four<div>five</div>six", "One two\nthree\n\nFour\n\nfive\nsix"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  1. x\n  2. y\n- c"),
    ("<table><tr><th>Name<th>N<tr><td>Ann<td>12<tr><td>Bobby Lee<td>3</table>", "Name       N\nAnn        12\nBobby Lee  3"),
    ("<head><title>t</title></head><script>'</p>'</script><style>p{}</style>x<template>y</template>", "x"),
    ("<div hidden>a</div><p style='display: NONE'>b<p>c<span style=\"visibility:hidden\">d</span>", "c"),
    ("<pre>  a\n   b</pre>", "  a\n   b"), ("x<!-- <p>no</p> -->y", "xy"), ("</div></p>stray", "stray"),
    ("<table><tr><td>a</div>b<td>c</table>d", "ab  c\n\nd"), ("<dl><dt>t<dd>d</dl>", "t\nd"),
    ("<p>unclosed <a href=\"x>", "unclosed <a href=\"x>"), ("<textarea><b>raw</b></textarea>", "<b>raw</b>"),
    ("<img alt='Bob's car'>First sentence. <b>Second</b> one doesn't show.</p>", "First sentence. Second one doesn't show."),
    ("<a title=it's href=/b/>one</a> <i \">two</i> <b class = 'x>y' id=>three</b'> isn't", "one two three isn't"),
    ("<b><td>Hello</td></b> x", "Hello x"), ("<tr><td>a<td>b</tr>c", "a  b\nc"),
    ("<div style='visibility: hidden'>a<b style='visibility:visible'>b</b><p>c</div>d", "b\nd"),
    ("<div style='display:none'><b style='visibility:visible'>b</b></div>d", "d"),
    ("<table><tr><td><h1>Title</h1><p>One.<p>Two.<ul><li>x<li>y</ul><td>side</table>end",
     "Title\n\nOne.\n\nTwo.\n\n- x\n- y\nside\n\nend"),
    ("<table><tr><td>a<br>b<td>c<tr><td>dddd<td><p>e</table>", "a b   c\ndddd  e"),
    ("<ol start=5><li>a<li>b</ol><ol start='0'><li>c</ol><ol start=x><li>d</ol>", "5. a\n6. b\n\n0. c\n\n1. d"),
    ("<p title='a'b' hidden>x</p><p title=don't style='display:none'>y</p><p title='> hidden'>z", "z"),
])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


class Letters(HTMLParser):
    """How often each letter stands on a page, outside of what never shows, by the standard library's parser."""

    def __init__(self, page):
        super().__init__(convert_charrefs=True)
        self.inside, self.letters = [], Counter()
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style", "title"):
            self.inside.append(tag)

    def handle_endtag(self, tag):
        if tag in self.inside:
            self.inside.remove(tag)

    def handle_data(self, data):
        if not self.inside:
            self.letters.update(filter(str.isalpha, data))


def test_all_text_of_the_pages_is_kept(spark, mid_dir):
    for page in spark.read.parquet(f"{mid_dir}/pages.parquet").where("html IS NOT NULL").collect():
        assert Counter(filter(str.isalpha, html_text.visible_text(page.html))) == Letters(page.html).letters, page.page_id


def test_deep_and_long_pages():
    assert html_text.visible_text("<div><b>" * 50_000 + "deep") == "deep"
    assert html_text.visible_text("<p>word</p>" * 50_000).count("word") == 50_000


def test_every_page_gives_its_words(spark, small_dir):
    rows = html_text.run_html_text(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all("<p>" not in r.text and "track(" not in r.text for r in rows)
    odd = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a", "x")], PAGES)
    assert {(r.page_id, r.text) for r in html_text.extract_text(odd).collect()} == {(1, ""), (1, "a")}


def test_vectors_with_repeated_and_missing_ids(spark):
    random = np.random.default_rng(11)
    a, b = random.normal(size=(2, 64))
    near = lambda v: (v + 0.02 * random.normal(size=64)).tolist()
    rows = [(7, near(a)), (7, near(a)), (7, near(b)), (None, near(a)), (3, near(b)), (None, random.normal(size=64).tolist()),
            (None, None)]
    found = vector_dedup.link_vectors(spark.createDataFrame([(*r, "x") for r in rows], VECTORS)).collect()
    key = lambda row: tuple((x is None, x) for x in row)
    expected = [(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (7, 1, 3, False), (3, 1, 3, True), (None, 0, None, True),
                (None, 0, None, True)]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)

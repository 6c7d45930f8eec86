"""Token alignment against a plain version that follows byte offsets. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tablecraft.llm import alignment
from tests.llm.rows import documents, odd_documents, with_clashes

TEXTS = ["The cat sat on the mat.", "the CAT sat  on   the mat", "naïve café — 12,345 €", "a\nb\n\n c\t\td", "😀😀 of 🏳️‍🌈", "",
         None, "▁is read as a space", "<|endoftext|> and <s> are plain text </s><0x41>", " starts with a space", "\n", "\x00\x01",
         "don't we'll I'D", "ещё один текст", "日本語の文章です。", "x" * 300, "unbelievably internationalization", "   "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoders(folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def character_bytes():
    """The byte that each character of a byte-level token stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def brute(rows, encoders):
    a, b = encoders
    bytes_of = character_bytes()
    aligned, counts = [], Counter()
    for doc_id, text in rows:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(bytes_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append((doc_id, [], [], [], []))
            continue
        ends = lambda tokens: [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, e in zip(a_ids, a_ends) for y, f in zip(b_ids, b_ends) if e == f]
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
            groups.append(inside(a_ids, a_ends) + "|" + inside(b_ids, b_ends))
            start = end
        counts.update(links)
        aligned.append((doc_id, a_ids, b_ids, groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [(doc_id, len(x), len(y), len(groups),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            for doc_id, x, y, groups, links in aligned]


def rated(docs, folder, share=alignment.FREQUENT_SHARE):
    aligned = alignment.staged(alignment.align(docs, folder), "aligned")
    return alignment.rate_links(aligned, folder, share)


@pytest.mark.parametrize("share", [alignment.FREQUENT_SHARE, 0.02, 2.0])
def test_links_and_counts_match_the_plain_version(spark, folder, encoders, share):
    rows = [(i, text) for i, text in enumerate(TEXTS * 2)] + [(5, "again"), (5, "again"), (None, "no id")]
    found = rated(documents(spark, rows), folder, share).collect()
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(brute(rows, encoders), key=key)


def test_groups_can_be_read(spark, folder, encoders):
    row = alignment.align(documents(spark, [(1, "unbelievably good")]), folder, with_groups=True).first()
    assert hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256
    sides = [group.split("|") for group in row.groups.split(";")]
    assert len(sides) == row.n_groups
    assert encoders[1].decode([int(i) for _, b in sides for i in b.split(",")]) == "unbelievably good"


def test_odd_and_empty_tables(spark, folder, encoders):
    odd = with_clashes(odd_documents(spark)).where("doc_id IS NULL OR doc_id <> 6")
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, rated(odd, folder).collect()), key=key) == sorted(brute(rows, encoders), key=key)
    long_text = odd_documents(spark).where("doc_id = 6")
    assert rated(long_text, folder).first().n_groups > 40_000
    assert rated(documents(spark, []), folder).count() == 0


def test_all_documents_have_tokens(spark, small_dir):
    found = alignment.run_token_alignment(spark, small_dir)
    assert found.where("n_links > 0 AND n_best > 0 AND n_best <= n_links AND count_sum >= n_links").count() > 190

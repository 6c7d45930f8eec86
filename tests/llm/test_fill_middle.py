"""Fill-in-the-middle documents against a character-wise version. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import fill_middle
from tests.llm.rows import documents, odd_documents, with_clashes


def brute(doc_id, text, percent=100, suffix_first=50, seed=7):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.lists(st.text(alphabet="a\n\né€😀\x8a", max_size=40), max_size=8), st.integers(0, 2**32 - 1),
       st.integers(0, 2**32 - 1), st.integers(0, 3))
@settings(max_examples=300, deadline=None)
def test_cuts_of_any_batch(texts, one, other, skipped):
    texts = ["x\ny"] * skipped + texts
    column = lambda value: pa.array([value] * (len(texts) - skipped), pa.int64())
    found = fill_middle.line_cuts(pa.array(texts, pa.string()).slice(skipped), column(one), column(other)).to_pylist()
    for text, cut in zip(texts[skipped:], found, strict=True):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
        sizes = [len("".join(part).encode()) for part in (lines[:a], lines[a:b])]
        assert cut == {"n": len(lines), "prefix": sizes[0], "middle": sizes[1]}


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 10), (0, 50)])
def test_documents_match_the_plain_version(spark, percent, suffix_first):
    shapes = ["", "\n", "one", "one\n", "a\nb\nc", "\n\n\n", "é€\n😀\n\r\nx", "has <S> in it\nb", "< P>\n<\nS>", "a<\n<P\n>"]
    rows = [(i, shapes[i % len(shapes)] * (1 + i % 3)) for i in range(200)] + [(7, "again"), (7, "again"), (None, "a\nb")]
    found = fill_middle.rearrange(documents(spark, rows), percent, suffix_first)
    found = found.withColumn("text", fill_middle.restored(found["output"], found["form"])).collect()
    assert len(found) == len(rows)
    for (doc_id, text), row in zip(rows, found):
        assert tuple(row) == (doc_id, *brute(doc_id, text, percent, suffix_first), text)


def test_odd_and_empty_tables(spark):
    odd = with_clashes(odd_documents(spark))
    texts = [(r.doc_id, r.text) for r in odd.collect()]
    assert [tuple(r) for r in fill_middle.rearrange(odd).collect()] == [(i, *brute(i, t)) for i, t in texts]
    assert fill_middle.rearrange(documents(spark, [])).count() == 0


def test_every_document_is_restored(spark, mid_dir):
    found = {r.doc_id: r for r in fill_middle.run_fill_middle(spark, mid_dir).collect()}
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc in docs:
        assert found[doc.doc_id].restored_sha256 == sha(doc.text or "")
        assert found[doc.doc_id].output_sha256 == sha(brute(doc.doc_id, doc.text)[-1])
    assert np.mean([r.form == "spm" for r in found.values()]) == pytest.approx(0.5, abs=0.1)

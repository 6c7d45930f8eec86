"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Every document is encoded with a byte-level vocabulary (A) and a word-piece vocabulary (B). Where an A token and a B
token end at the same byte they are linked, and these places cut the document into groups of tokens that cover the same
bytes. Most groups hold one token of either side with the same bytes, so a table made once leads from each A token to
its B token, and such links are counted in vectors as long as the vocabulary. Only the other links are counted by
shuffling pairs of ids.

How often a pair is linked in the whole corpus is then looked up for every link of every document: in those vectors, in
a table of the most frequent other pairs, whose number is bounded whatever the corpus holds, and by a join for the rest.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

#: A pair with at least this share of all links outside the vectors is frequent; there can't be more than 1 / share.
FREQUENT_SHARE = 1 / (1 << 16)
#: Documents that are aligned at a time.
_BLOCK = 128

#: How the byte-level vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _decimal(count: int) -> np.ndarray:
    """The numbers below ``count`` as rows of ASCII digits, filled up with zero bytes, and room for a separator."""
    width = len(str(count))
    return np.array([str(i) for i in range(count)], dtype=f"S{width + 1}").view(np.uint8).reshape(count, width + 1)


class Vocabularies:
    """Both encoders and, for every token, its length in bytes; ``same`` leads from an A id to the B id with the same
    bytes, or to -1."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        a_bytes = sorted(ranks, key=ranks.get)
        self.b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                        b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
        # A byte has a token of its own beside the piece for the character, which is what texts are encoded with.
        usable = [i for i in range(len(self.b_bytes)) if not b.is_control(i) and not b.is_unknown(i)]
        ids = {self.b_bytes[i]: i for i in sorted(usable, key=b.is_byte, reverse=True)}
        self.same = np.array([ids.get(token, -1) for token in a_bytes])
        self.a_length, self.b_length = (np.array(list(map(len, t)), dtype=np.int64) for t in (a_bytes, self.b_bytes))
        self.a_digits, self.b_digits = _decimal(len(a_bytes)), _decimal(len(self.b_bytes))


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> Vocabularies:
    return Vocabularies(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


def _joined_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, both: Vocabularies,
                   tokens: np.ndarray) -> list[bytes]:
    """The ids of each document, which has ``tokens`` of them on both sides, as ``a1,a2|b1;a3|b2,b3``."""
    width = max(both.a_digits.shape[1], both.b_digits.shape[1])
    text = np.zeros((len(a) + len(b), width), dtype=np.uint8)
    b_before = np.repeat(np.append(0, last_b[:-1] + 1)[:len(last_b)], np.diff(last_a, prepend=-1))
    a_before = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    for ids, last, before, digits, end in ((a, last_a, b_before, both.a_digits, b"|"),
                                           (b, last_b, a_before, both.b_digits, b";")):
        at = np.arange(len(ids)) + before
        text[at, :digits.shape[1]] = digits[ids]
        text[at, -1] = ord(",")
        text[at[last], -1] = ord(end)
    used = text != 0
    ends = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, np.cumsum(tokens))]
    joined = text[used].tobytes()
    return [joined[start:max(start, end - 1)] for start, end in zip(ends, ends[1:])]


_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, same array<int>, "
            "same_times array<int>, pairs array<bigint>, pair_times array<int>")


def _lists(of_doc: np.ndarray, docs: int, *values: np.ndarray) -> list[pa.Array]:
    """A list for every document from values that are sorted by document."""
    starts = pa.array(np.searchsorted(of_doc, np.arange(docs + 1)), pa.int32())
    return [pa.ListArray.from_arrays(starts, pa.array(v)) for v in values]


def align_texts(doc_ids: pa.Array, texts: list[str | None], both: Vocabularies, with_groups: bool) -> pa.RecordBatch:
    """The rows of :func:`align` for some documents."""
    b_ids = both.b.encode([text or "" for text in texts], num_threads=1)
    for i, text in enumerate(texts):
        if not text or b"".join(map(both.b_bytes.__getitem__, b_ids[i])) != b" " + text.encode():
            b_ids[i] = []
    # Every text is the sum of its byte-level tokens.
    a_ids = [both.a.encode_to_numpy(" " + text, disallowed_special=()) if ids else np.empty(0, np.uint32)
             for text, ids in zip(texts, b_ids)]
    n_a, n_b = (np.array(list(map(len, ids)), dtype=np.int64) for ids in (a_ids, b_ids))
    a = np.concatenate(a_ids).astype(np.int64)
    b = np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
    a_end, b_end = np.cumsum(both.a_length[a]), np.cumsum(both.b_length[b])
    at = np.searchsorted(a_end, b_end)
    last_b = np.flatnonzero(a_end[at] == b_end)
    last_a = at[last_b]
    of_doc = np.searchsorted(np.cumsum(n_b), last_b, side="right")
    groups = _joined_groups(a, b, last_a, last_b, both, n_a + n_b)
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]

    pieces = len(both.b_bytes)
    every = len(both.same) * pieces
    links, times = np.unique(of_doc * every + a[last_a] * pieces + b[last_b], return_counts=True)
    of_doc, links, times = links // every, links % every, times.astype(np.int32)
    one = both.same[links // pieces] == links % pieces
    columns = [doc_ids, n_a, n_b, np.diff(np.searchsorted(last_b, np.append(0, np.cumsum(n_b)))), digests,
               *_lists(of_doc[one], len(texts), (links[one] // pieces).astype(np.int32), times[one]),
               *_lists(of_doc[~one], len(texts), links[~one], times[~one])]
    names = [field.split()[0] for field in _ALIGNED.split(", ")]
    if with_groups:
        columns, names = [*columns, [g.decode() for g in groups]], [*names, "groups"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def align(docs: DataFrame, folder: str, with_groups: bool = False) -> DataFrame:
    """One row per document: its tokens of either vocabulary, its groups and its links.

    ``n_a``, ``n_b`` and ``n_groups`` are counts; each group has one link, that of its last two tokens.
    ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``, which ``with_groups`` adds as a
    column. ``same`` are the A ids linked to the B token with the same bytes and ``pairs`` the other links, as A id x B
    vocabulary size + B id, both with the number of ``times``.

    A starts with a space, as B adds one. Texts that are null or empty, or that B can't give back exactly, have no
    tokens. ``folder`` holds both vocabularies and must be readable by every worker.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                doc_ids, texts = batch.slice(at, _BLOCK).columns
                yield align_texts(doc_ids, texts.to_pylist(), both, with_groups)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        of_batches, _ALIGNED + ", groups string" * with_groups)


def same_counts(aligned: DataFrame, tokens: int) -> np.ndarray:
    """How often each A token is linked to the B token with the same bytes. Every task sends one vector at most."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(tokens, dtype=np.int64)
        for batch in batches:
            ids, times = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
            total += np.bincount(ids, times, minlength=tokens).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["a", "links"])

    found = aligned.select("same", "same_times").mapInArrow(of_batches, "a bigint, links bigint")
    total = np.zeros(tokens, dtype=np.int64)
    for row in found.groupBy("a").agg(F.sum("links").alias("links")).collect():
        total[row.a] = row.links
    return total


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(``pair``, ``links``): how often each pair of tokens with different bytes is linked."""
    return (aligned.select(F.inline(F.arrays_zip("pairs", "pair_times"))).groupBy(F.col("pairs").alias("pair"))
            .agg(F.sum("pair_times").alias("links")))


def _best_counts(pairs: DataFrame, counted: np.ndarray, both: Vocabularies) -> np.ndarray:
    """The highest count of each B token over all A tokens."""
    best = np.zeros(len(both.b_bytes), dtype=np.int64)
    np.maximum.at(best, both.same[both.same >= 0], counted[both.same >= 0])
    highest = pairs.groupBy((F.col("pair") % len(best)).alias("b")).agg(F.max("links").alias("links"))
    for row in highest.collect():
        best[row.b] = max(best[row.b], row.links)
    return best


def rate_links(aligned: DataFrame, folder: str, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """How well the tokens of each document match: the columns of :func:`align` up to ``groups_sha256``, ``n_best``,
    the links whose count over all documents is the highest of their B token (ties included), and ``count_sum``, the
    sum of the counts of all links.

    ``aligned`` is read several times, so stage it first.
    """
    both = vocabularies(folder)
    same = both.same
    counted = same_counts(aligned, len(same))
    totals = staged(pair_counts(aligned), "pair-counts")
    best = _best_counts(totals, counted, both)
    best_counts = aligned.sparkSession.createDataFrame(pd.DataFrame({"b": np.arange(len(best)), "best": best}))
    totals = totals.join(F.broadcast(best_counts), F.col("pair") % len(best) == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("best")).cast("int").alias("is_best"))
    least = (totals.agg(F.sum("links")).first()[0] or 0) * frequent_share
    frequent = np.array(totals.where(F.col("links") >= least).orderBy("pair").collect(), dtype=np.int64).reshape(-1, 3)
    is_best = (counted == best[same]).astype(np.int64)
    about = [field.split()[0] for field in _ALIGNED.split(", ")[:5]]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, count_sum = np.zeros((2, batch.num_rows), dtype=np.int64)
            of_doc, ids, times = _flat(batch, "same", "same_times")
            np.add.at(n_best, of_doc, times * is_best[ids])
            np.add.at(count_sum, of_doc, times * counted[ids])
            of_doc, pairs, times = _flat(batch, "pairs", "pair_times")
            at = np.searchsorted(frequent[:, 0], pairs)
            known = np.append(frequent[:, 0], -1)[at] == pairs
            np.add.at(n_best, of_doc[known], times[known] * frequent[at[known], 2])
            np.add.at(count_sum, of_doc[known], times[known] * frequent[at[known], 1])
            rare = _lists(of_doc[~known], batch.num_rows, pairs[~known], times[~known].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in about), pa.array(n_best), pa.array(count_sum), *rare],
                names=[*about, "n_best", "count_sum", "pairs", "pair_times"])

    schema = ", ".join([*_ALIGNED.split(", ")[:5], "n_best bigint, count_sum bigint", *_ALIGNED.split(", ")[7:]])
    rated = staged(aligned.mapInArrow(of_batches, schema).withColumn("row", F.monotonically_increasing_id()), "rated")
    rare = (rated.select("row", F.inline(F.arrays_zip("pairs", "pair_times"))).join(totals, F.col("pairs") == F.col("pair"))
            .groupBy("row").agg(F.sum(F.col("pair_times") * F.col("is_best")).alias("more_best"),
                                F.sum(F.col("pair_times") * F.col("links")).alias("more_count")))
    more = lambda c, d: (F.col(c) + F.coalesce(d, F.lit(0))).alias(c)
    return rated.join(rare, "row", "left").select(*about, more("n_best", "more_best"), more("count_sum", "more_count"))


def _flat(batch: pa.RecordBatch, values: str, times: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of every value of a list column, the values and their times."""
    sizes = batch[values].value_lengths().to_numpy(zero_copy_only=False)
    return (np.repeat(np.arange(len(sizes)), sizes),
            *(batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (values, times)))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the word-piece tokens of all documents; the folder of both vocabularies is named by
    ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    rated = rate_links(staged(align(load(spark, data_dir, "documents"), folder), "aligned"), folder)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                        "groups_sha256")

"""Rearranging documents so that a language model learns to fill in their middle.

A document is cut at two of its line ends into a prefix, a middle and a suffix, and the middle is moved to the end
behind marks, either after prefix and suffix or after suffix and prefix. The line ends of a whole batch of texts are
found eight bytes at a time: the UTF-8 bytes are read as 64-bit words, the bytes that end a line are marked with a few
additions and masks, and marks are counted by word. A running count then leads to the word that holds the wanted line
end, and the marks within that one word to its byte.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import load

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SEVEN_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


class LineEnds:
    """The line ends in the bytes of several texts that lie side by side, ``edges`` apart. The last byte of a text ends
    a line whatever it is."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
        padded[:len(data)] = data
        other = padded.view("<u8") ^ _NEWLINES
        # A byte's high bit ends up set exactly where the byte was a newline; no sum carries into the next byte.
        self.marked = ~(((other & _SEVEN_BITS) + _SEVEN_BITS) | other | _SEVEN_BITS)
        self.marked.view(np.uint8)[edges[1:][np.diff(edges) > 0] - 1] = 0x80
        # One more after all texts, so that there is always a line end to find.
        self.marked.view(np.uint8)[len(data)] = 0x80
        self.in_word = np.bitwise_count(self.marked).astype(np.int64)
        self.so_far = np.cumsum(self.in_word)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many lines end before each byte position."""
        word, below = at >> 3, (_ONE << (8 * (at & 7)).astype(np.uint64)) - _ONE
        return self.so_far[word] - self.in_word[word] + np.bitwise_count(self.marked[word] & below)

    def after_line(self, number: np.ndarray) -> np.ndarray:
        """The byte position after each numbered line, counted from 1 over all texts."""
        word = np.searchsorted(self.so_far, number)
        skip = number - (self.so_far[word] - self.in_word[word]) - 1
        marks = self.marked[word]
        for i in range(7):
            marks = np.where(skip > i, marks & (marks - _ONE), marks)
        return word * 8 + (np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3) + 1


_CUTS = pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())])


def line_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Where two random numbers cut each UTF-8 text of ``n`` lines: the lengths of its prefix and middle in bytes.

    A number falls on one of the n + 1 places before, between and after the lines by its remainder.
    """
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    ends = LineEnds(data, edges)
    first = ends.before(edges)
    lines = np.diff(first)
    places = np.sort([one.to_numpy() % (lines + 1), other.to_numpy() % (lines + 1)], axis=0)
    low, high = (np.where(k > 0, ends.after_line(np.maximum(first[:-1] + k, 1)), edges[:-1]) for k in places)
    return pa.StructArray.from_arrays([pa.array(x) for x in (lines, low - edges[:-1], high - low)], fields=list(_CUTS))


def _random_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def rearrange(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7,
              marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the documents are rearranged; their form is ``psm`` (prefix, suffix, middle) or, for
    ``suffix_first_percent`` of them, ``spm`` (suffix, prefix, middle). The others stay ``plain``, as do texts that are
    empty or contain one of the ``marks``; their ``output`` is the text, and they have no prefix and middle. A null text
    is an empty one, a null ``doc_id`` draws its numbers like an empty id, and repeated rows come out alike.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], text.alias("text"), *_random_numbers(docs["doc_id"], seed))
    cuts = F.arrow_udf(line_cuts, "struct<n: bigint, prefix: bigint, middle: bigint>")
    rows = rows.withColumn("cut", cuts(F.col("text").cast("binary"), "h1", "h2"))
    plain = (F.col("text") == "") | (F.col("h3") % 100 >= percent)
    for mark in marks:
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    after = F.col("cut.prefix") + F.col("cut.middle")
    part = lambda start, length: F.substring(F.col("text").cast("binary"), start, length).cast("string")
    rows = rows.select("doc_id", "text", "cut.n", form.alias("form"),
                       part(F.lit(1), F.col("cut.prefix").cast("int")).alias("prefix"),
                       part((F.col("cut.prefix") + 1).cast("int"), F.col("cut.middle").cast("int")).alias("middle"),
                       part((after + 1).cast("int"), F.octet_length("text")).alias("suffix"))
    before_prefix, before_suffix, before_middle = map(F.lit, marks)
    front, back = F.concat(before_prefix, "prefix"), F.concat(before_suffix, "suffix")
    moved = F.when(F.col("form") == "psm", F.concat(front, back)).otherwise(F.concat(back, front))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.concat(moved, before_middle, "middle"))
    length = lambda c: F.when(F.col("form") != "plain", F.length(c).cast("long"))
    return rows.select("doc_id", "n", "form", length("prefix").alias("prefix_chars"),
                       length("middle").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged document was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def run_fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents, half of them suffix first, and report each output and the text restored from it by
    their digests."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = rearrange(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        digest(F.col("output")).alias("output_sha256"),
                        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))

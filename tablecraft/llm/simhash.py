"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the document's word shingles have it set in their
hash. Fingerprints of texts that share most shingles differ in few bits. To find every pair within ``max_bits`` bits
the fingerprint is cut into so few segments that one of them differs by at most one bit. Each segment is indexed
once whole and once for each of its bits left open, so such pairs meet in an equality join, which also checks the
full distance. With 4 bits this takes 3 segments of 21 or 22 bits, far more selective than 5 segments of 13 bits
that would have to match whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

BITS = 64
_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text: A-Z in lower case, split at ASCII white space, shingles joined
    by a space (a shorter text is one shingle), hashed with XXH64 and seed 42. A text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    last = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)):] - 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, _BLOCK):
        spans = zip(starts[at:min(at + _BLOCK, last)].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long."""
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(of_batches, "long")(text.cast("binary"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by at most one bit."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Index rows (``slot``, ``value``, ``bit``): each segment whole (``bit`` null) and with each one bit open, where
    ``bit`` is what the open bit held. ``slot`` names the segment or the open bit."""
    rows = []
    for number, (first, width) in enumerate(_segments(max_bits)):
        segment = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        rows.append(F.struct(F.lit(BITS + number).alias("slot"), segment.alias("value"),
                             F.lit(None).cast("int").alias("bit")))
        for i in range(width):
            mask = F.lit(((1 << width) - 1) ^ (1 << i))
            held = F.shiftrightunsigned("fingerprint", first + i).bitwiseAND(F.lit(1))
            rows.append(F.struct(F.lit(first + i).alias("slot"), segment.bitwiseAND(mask).alias("value"),
                                 held.cast("int").alias("bit")))
    return prints.select("fingerprint", "first_id", F.inline(F.array(*rows)))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (``a``, ``b``) of ``first_id`` whose distinct ``fingerprint`` values differ by at most ``max_bits``
    bits. A pair can appear once for each segment in which it is close.

    The index has 67 rows for each fingerprint with 4 bits, which Spark doesn't foresee from the size of ``prints``. The
    join is therefore told to sort and merge, or Spark would gather one side in the driver and send it to every task.
    """
    index = _variants(prints, max_bits)
    left = index.where("bit IS NULL OR bit = 0").select(
        "slot", "value", F.col("fingerprint").alias("f"), F.col("first_id").alias("a"))
    right = index.where("bit IS NULL OR bit = 1").select(
        "slot", "value", F.col("fingerprint").alias("g"), F.col("first_id").alias("b"))
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits
    once = (F.col("slot") < BITS) | (F.col("f") < F.col("g"))
    return left.hint("merge").join(right, ["slot", "value"]).where(near & once).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id`` and ``first``, whether the document has the
    id and the fingerprint that stand for its group. Groups are told apart by fingerprints, as ids can be repeated."""
    rows = staged(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fingerprint")), "prints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    found = connected_components(link_fingerprints(
        prints.select("fingerprint", F.col("fingerprint").alias("first_id")), max_bits)).toDF("linked", "group")
    firsts = (prints.where("first_id IS NOT NULL").join(found, prints["fingerprint"] == found["linked"]).groupBy("group")
              .agg(F.min(F.struct("first_id", "fingerprint")).alias("least")))
    classes = prints.join(found.join(firsts, "group"), prints["fingerprint"] == F.col("linked"), "left").select(
        "fingerprint", F.coalesce("least.first_id", "first_id").alias("component_id"),
        F.coalesce("least.fingerprint", prints["fingerprint"]).alias("first_print"))
    first = (F.col("doc_id") == F.col("component_id")) & (F.col("fingerprint") == F.col("first_print"))
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", first.alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` reachable over fingerprints that differ by at most ``max_bits`` bits.

    Equal fingerprints are one class, so copies are never paired with each other. Null and blank texts have the
    fingerprint 0 and are linked like any other. Repeated rows stay; a null ``doc_id`` is never a component's id
    unless the whole component has none.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Different documents that share a ``doc_id`` are judged each by its own group. Rows without a ``doc_id`` stay.
    """
    found = _grouped(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    ids = staged(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("first").alias("stays"))
                 .where("rows > 1 OR NOT stays"), "dropped")
    # Both lists are staged: only where they are too large to be sent to every task are texts shuffled.
    dropped = staged(ids.where("NOT stays").select("doc_id"), "dropped")
    repeated = staged(ids.where("stays").select("doc_id"), "repeated")
    once = docs.join(dropped, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")
    firsts = found.where("first").join(repeated, "doc_id", "left_semi").select("doc_id", "fingerprint")
    again = docs.join(repeated, "doc_id", "left_semi").select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), F.struct("*").alias("row"))
    again = again.join(firsts, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return once.union(again.select("row.*")).select(*docs.columns)


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with 4-word shingles and at most 4 differing bits."""
    return near_duplicates(load(spark, data_dir, "documents"), shingle_words=4, max_bits=4)

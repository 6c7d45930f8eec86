"""Sharding documents by a k-d tree over their metadata.

All documents start in one cell. Every cell that still holds more than one shard's bytes is split along the metadata
dimension in which its documents spread widest, at the weighted median: the value that leaves each side the bytes of
its shards. Medians come from histograms that Spark aggregates over all documents, one narrow pass to find the
median's slice and one to divide the slice. Only the splits themselves, at most one for each shard, reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.running import total_before, unit_hash
from tablecraft.llm.staging import staged
from tablecraft.sources.tables import load

_SLICES = 4096
ROW_BYTES = 8


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed cost of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def document_dimensions(docs: DataFrame) -> dict[str, Column]:
    """Metadata as numbers in [0, 1): source and language as codes, length on a logarithmic scale; null is 0."""
    def code(name: str) -> Column:
        return F.coalesce(F.crc32(docs[name].cast("binary")) / F.lit(float(1 << 32)), F.lit(0.0))

    return {"source": code("source"), "lang": code("lang"),
            "length": F.log2(text_bytes(docs["text"]).cast("double")) / 32}


def _splits(cells: DataFrame, dims: list[str], shards: dict[int, int], level: int) -> list[tuple]:
    """For each cell with several shards: (cell, dimension, low, width, slice, part, shards on the left)."""
    names = [n for d in dims for n in (f"{d}_low", f"{d}_high")]
    bounds = cells.groupBy("cell").agg(F.sum("size").alias("bytes"), *[
        f(F.col(d)).alias(f"{d}_{end}") for d in dims for f, end in ((F.min, "low"), (F.max, "high"))]).collect()
    chosen = []
    for row in bounds:
        if shards[row["cell"]] > 1:
            spans = [(row[high] - row[low], -i, row[low]) for i, (low, high) in enumerate(zip(names[::2], names[1::2]))]
            width, place, low = max(spans)
            left = shards[row["cell"]] // 2
            chosen.append((row["cell"], -place, low, width, row["bytes"] * left / shards[row["cell"]], left))
    if not chosen:
        return []
    spark = cells.sparkSession
    wanted = spark.createDataFrame(chosen, "cell int, dim int, low double, width double, goal double, left int")
    placed = _placed(cells.join(F.broadcast(wanted), "cell"), dims, level)
    before = Window.partitionBy("cell").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("bytes").over(before), F.lit(0))
    slices = (placed.groupBy("cell", "slice", "goal").agg(F.sum("size").alias("bytes")).withColumn("start", start)
              .where("start <= goal").groupBy("cell").agg(F.max_by(F.struct("slice", "start"), "slice").alias("cut")))
    cut = spark.createDataFrame([(r["cell"], r["cut"]["slice"], r["cut"]["start"]) for r in slices.collect()],
                                "cell int, slice int, start long")
    # The right side begins at the part edge where the bytes so far are nearest to the goal.
    before = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.join(F.broadcast(cut), ["cell", "slice"]).groupBy("cell", "part", "goal", "start")
             .agg(F.sum("size").alias("bytes"))
             .withColumn("from", F.col("start") + F.coalesce(F.sum("bytes").over(before), F.lit(0))))
    edges = parts.select("cell", "goal", F.inline(F.array(
        F.struct(F.col("part").alias("edge"), F.col("from").alias("so_far")),
        F.struct((F.col("part") + 1).alias("edge"), (F.col("from") + F.col("bytes")).alias("so_far")))))
    nearest = edges.groupBy("cell").agg(F.min_by("edge", F.abs(F.col("so_far") - F.col("goal"))).alias("edge"))
    edge_of = {r["cell"]: r["edge"] for r in nearest.collect()}
    slice_of = {r["cell"]: r["slice"] for r in cut.collect()}
    return [(cell, dim, low, width, slice_of[cell], edge_of[cell], left) for cell, dim, low, width, _, left in chosen]


def _placed(cells: DataFrame, dims: list[str], level: int) -> DataFrame:
    """Add each row's ``slice`` along the split dimension and its ``part`` of the slice, which divides equal values."""
    value = F.array(*dims)[F.col("dim")]
    part = F.when(F.col("width") > 0, F.floor((value - F.col("low")) / F.col("width") * _SLICES)).otherwise(0)
    tie = F.floor(unit_hash(F.lit(level), F.col("doc_id"), F.col("size")) * _SLICES)
    return cells.withColumns({"slice": F.least(part, F.lit(_SLICES - 1)).cast("int"), "part": tie.cast("int")})


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                  dimensions: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, its gapless place
    in the shard.

    Give the number of shards or the bytes each should hold. ``dimensions`` maps names to numeric columns of ``docs``
    (default: :func:`document_dimensions`). Shards get equal bytes as far as whole documents allow; documents that
    are equal in every dimension can lie in different shards. A null text has no bytes. The result is the same for
    the same rows.
    """
    dimensions = dimensions or document_dimensions(docs)
    named = [c.cast("double").alias(f"dim_{i}") for i, c in enumerate(dimensions.values())]
    dims = [f"dim_{i}" for i in range(len(named))]
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    cells = staged(docs.select("doc_id", text_bytes(docs["text"]).alias("size"), F.crc32(text).alias("text_crc32"),
                               F.lit(0).alias("cell"), *named), "cells")
    if shards is None:
        shards = max(1, math.ceil((cells.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    held, level = {0: shards}, 0
    while splits := _splits(cells, dims, held, level):
        rows = [s[:6] + (s[0] + s[6],) for s in splits]
        table = cells.sparkSession.createDataFrame(
            rows, "cell int, dim int, low double, width double, cut int, cut_part int, right int")
        split = _placed(cells.join(F.broadcast(table), "cell", "left"), dims, level)
        above = (F.col("slice") > F.col("cut")) | ((F.col("slice") == F.col("cut")) & (F.col("part") >= F.col("cut_part")))
        cells = split.withColumn("cell", F.when(F.col("right").isNotNull() & above, F.col("right"))
                                 .otherwise(F.col("cell"))).select(*cells.columns)
        for cell, *_, left in splits:
            held[cell + left], held[cell] = held[cell] - left, left
        level += 1
    placed = staged(cells.select("doc_id", "size", "text_crc32", F.col("cell").alias("shard"), F.lit(1).alias("one"),
                                 unit_hash("doc_id", "size", "text_crc32").alias("order")), "shards")
    return (total_before(placed, "shard", "order", "one", ["doc_id", "size", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int | None = None, target_bytes: int | None = None,
                 dimensions: dict[str, Column] | None = None) -> None:
    """Write ``docs`` to ``path`` with one folder ``shard=<n>`` for each shard, rows in order of their slots.

    If ``docs`` has a column ``shard``, the folders are named ``shard_number=<n>``. A large shard is written as several files of consecutive slots. Rows that share a ``doc_id`` go to one place.
    """
    places = (assign_shards(docs, shards, target_bytes, dimensions).groupBy(F.col("doc_id").alias("id"))
              .agg(F.min(F.struct("shard", "slot")).alias("place")))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).alias("r")
    folder = "shard" if "shard" not in docs.columns else "shard_number"
    order = [F.col("p.place.shard").alias(folder), F.col("p.place.slot").alias("place_in_shard")]
    placed = rows.join(places.alias("p"), F.col("r.id").eqNullSafe(F.col("p.id"))).select("row.*", *order)
    (placed.repartitionByRange(folder, "place_in_shard").sortWithinPartitions(folder, "place_in_shard")
     .drop("place_in_shard").write.partitionBy(folder).parquet(path))


def run_kd_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards of near equal bytes; the shard count is fixed, so no row moves if it grows."""
    placed = assign_shards(load(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

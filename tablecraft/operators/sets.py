"""Set operations by position and by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame, by_name: bool = False) -> DataFrame:
    """Concatenate, keeping duplicates; by position unless ``by_name``."""
    return reduce(lambda a, b: a.unionByName(b) if by_name else a.union(b), frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    return union_all(*frames).distinct()


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (planned as a left-anti join, NULL-safe)."""
    return left.subtract(right)


def multiset_difference(source: DataFrame, target: DataFrame, side_name: str = "side") -> DataFrame:
    """Rows whose count differs between two tables, tagged ``source_only`` or ``target_only`` as many times as the
    surplus, NULL equal to NULL.

    Both sides are counted per distinct row (partial aggregation), the counts are compared by a full outer join on
    all columns with NULL-safe equality, and each surplus is expanded back to rows.
    """
    cols = source.columns
    s = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("_s")).select(
        *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(cols)], "_s")
    t = target.groupBy(*cols).agg(F.count(F.lit(1)).alias("_t")).select(
        *[F.col(c).alias(f"_t_{i}") for i, c in enumerate(cols)], "_t")
    cond = reduce(lambda a, b: a & b, [F.col(f"_s_{i}").eqNullSafe(F.col(f"_t_{i}")) for i in range(len(cols))])
    both = s.join(t, cond, "full").select(
        *[F.coalesce(f"_s_{i}", f"_t_{i}").alias(c) for i, c in enumerate(cols)],
        F.coalesce("_s", F.lit(0)).alias("_s"), F.coalesce("_t", F.lit(0)).alias("_t"))
    diff = both.filter(F.col("_s") != F.col("_t")).select(
        F.when(F.col("_s") > F.col("_t"), F.lit("source_only")).otherwise(F.lit("target_only")).alias(side_name),
        *cols, F.abs(F.col("_s") - F.col("_t")).alias("_n"))
    return diff.select(side_name, *cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_x")) \
        .drop("_x")

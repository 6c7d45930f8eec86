"""Running totals over groups of any size.

A window over a whole group would put the group into one task. Here each group is dealt into bins along its sort
rank: rows are totalled within a bin, and each bin starts at the total of the bins before it, taken from a small
table with one row per group and bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 8192


def unit_hash(*columns: Column | str) -> Column:
    """A reproducible number in [0, 1) that is uniform over distinct inputs."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def total_before(df: DataFrame, group: str, rank: str, value: str, ties: list[str], out: str,
                 rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come earlier in the order of
    ``rank`` (uniform in [0, 1)), then ``ties``. ``group`` must not be null. ``df`` is read twice, so stage it first.
    """
    bins = -(-df.count() // rows_per_bin) or 1
    binned = df.withColumn("_bin", F.floor(F.col(rank) * bins))
    by_bin = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (binned.groupBy(group, "_bin").agg(F.sum(value).alias("_sum"))
              .select(group, "_bin", F.coalesce(F.sum("_sum").over(by_bin), F.lit(0)).alias("_start")))
    earlier = Window.partitionBy(group, "_bin").orderBy(rank, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (binned.join(starts, [group, "_bin"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .drop("_bin", "_start"))

"""Window operators.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. For per-entity sequences that can be very
long (one sensor, one visitor), the helpers here also partition by a coarse time bucket and repair the bucket edges
from a small table of per-bucket bounds, so the largest task holds one entity's bucket, not its whole history.

The input is shuffled once by (entity, bucket) and persisted (memory, then disk); every window, per-bucket aggregate
and join back then reads that one layout without another exchange of the large side, and the source is scanned
once. A lost cached partition is recomputed from its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel


def _bucketed(df: DataFrame, keys: Sequence[str], bucket: Column, distinct: bool = False) -> DataFrame:
    """Rows with ``_bucket``, hash-partitioned by (keys, bucket) once and persisted for the passes that follow."""
    b = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    if distinct:
        b = b.distinct()
    return b.persist(StorageLevel.MEMORY_AND_DISK)


def _join_per_bucket(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per key and bucket; NULL keys match each other."""
    renamed = per_bucket.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(renamed, same, "left").drop(*[f"_of_{k}" for k in keys])


def _bucket_edges(df: DataFrame, keys: Sequence[str], order: str, bucket: str) -> DataFrame:
    """Per key and bucket: the last order value of the bucket before and the first of the bucket after."""
    per_bucket = df.groupBy(*keys, bucket).agg(F.min(order).alias("_bmin"), F.max(order).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    return per_bucket.select(*keys, bucket,
                             F.lag("_bmax").over(across).alias("_edge_prev"),
                             F.lead("_bmin").over(across).alias("_edge_next"))


def neighbour_values(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                     prev_name: str = "prev", next_name: str = "next", distinct: bool = False) -> DataFrame:
    """Add the previous and next value of ``order`` within each key (NULL at the edges).

    ``bucket`` must be a coarse, non-decreasing function of ``order`` (an hour or a day of a timestamp). Rows with
    equal ``order`` values are neighbours of each other in either order, which leaves the values unchanged.
    ``order`` must not be NULL. With ``distinct``, exact repeated rows are dropped in the same exchange.
    """
    b = _bucketed(df, keys, bucket, distinct)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    with_inner = b.select("*", F.lag(order).over(inside).alias("_in_prev"),
                          F.lead(order).over(inside).alias("_in_next"))
    edges = _bucket_edges(b, keys, order, "_bucket")
    return (_join_per_bucket(with_inner, edges, [*keys, "_bucket"])
            .withColumn(prev_name, F.coalesce("_in_prev", "_edge_prev"))
            .withColumn(next_name, F.coalesce("_in_next", "_edge_next"))
            .drop("_bucket", "_in_prev", "_in_next", "_edge_prev", "_edge_next"))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
               name: str = "session_no") -> DataFrame:
    """Number each key's sessions 1, 2, ... in time order; a gap longer than ``gap_seconds`` starts a new session.

    A row starts a session when it is the key's first row or its gap to the previous row exceeds the limit. The
    session number is the running count of starts: within a time bucket by a window, plus the starts of earlier
    buckets taken from a small per-bucket table. No window holds more than one key's bucket.
    """
    secs = F.col(ts).cast("double")
    b = _bucketed(df, [key], F.floor(secs / bucket_seconds))
    inside = Window.partitionBy(key, "_bucket").orderBy(ts)
    b = b.withColumn("_in_prev", F.lag(ts).over(inside))
    edges = _bucket_edges(b, [key], ts, "_bucket").drop("_edge_next")
    b = b.join(edges, [key, "_bucket"], "left").withColumn("_prev", F.coalesce("_in_prev", "_edge_prev"))
    starts = (F.col("_prev").isNull()
              | (F.col(ts).cast("double") - F.col("_prev").cast("double") > gap_seconds)).cast("int")
    b = b.withColumn("_start", starts)
    b = b.withColumn("_run", F.sum("_start").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = b.groupBy(key, "_bucket").agg(F.sum("_start").alias("_starts"))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_starts").over(across), F.lit(0)).alias("_before"))
    return (_join_per_bucket(b, offsets, [key, "_bucket"])
            .withColumn(name, (F.col("_before") + F.col("_run")).cast("int"))
            .drop("_bucket", "_in_prev", "_edge_prev", "_prev", "_start", "_run", "_before"))


def running_sum_by_peers(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column,
                         name: str = "running_total") -> DataFrame:
    """Running sum of ``value`` per key in ``order``, rows with equal ``order`` sharing one total (RANGE frame).

    ``bucket`` is a coarse non-decreasing function of ``order`` (a month of a date): the sum inside a bucket is a
    window, and the totals of earlier buckets come from a small per-bucket table.
    """
    b = _bucketed(df, keys, bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    b = b.withColumn("_run", F.sum(value).over(inside))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.sum("_bsum").over(across).alias("_before"))
    total = F.when(F.col("_before").isNull() & F.col("_run").isNull(), F.lit(None)).otherwise(
        F.coalesce("_before", F.lit(0)) + F.coalesce("_run", F.lit(0)))
    return (_join_per_bucket(b, offsets, [*keys, "_bucket"]).withColumn(name, total)
            .drop("_bucket", "_run", "_before"))


def ranks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tie_breaker: Sequence[Column]) -> DataFrame:
    """Gapped rank, dense rank and row number within each key (``row_number`` breaks ties by ``tie_breaker``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    w_unique = Window.partitionBy(*keys).orderBy(*order, *tie_breaker)
    return df.select("*", F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense_rnk"),
                     F.row_number().over(w_unique).alias("row_num"))


def shifted(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            values: dict[str, tuple[str, int, object]]) -> DataFrame:
    """Add values of other rows of the same key: ``values`` maps each new column to (column, distance, default).

    A negative distance looks back, a positive one ahead; the default stands where there is no such row. All columns
    share one window, so keys must have few rows each; :func:`neighbour_values` takes keys of any size.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", *[F.lead(c, n, default).over(w).alias(name) for name, (c, n, default) in values.items()])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """The row with the greatest ``ts`` of each key (``ts`` unique per key).

    Planned as an aggregate of ``max_by`` over a struct of the row, so the fold is partial before the shuffle and a
    key with many versions never gathers in one task.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(ts)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def sticky_running(df: DataFrame, keys: Sequence[str], order: str, exprs: dict[str, Column]) -> DataFrame:
    """Running aggregates over this and earlier rows (ROWS frame), e.g. a flag that stays on once set."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[c.over(w).alias(n) for n, c in exprs.items()])


def bucketed_ranks(df: DataFrame, keys: Sequence[str], value: str, tie_breaker: Sequence[str],
                   buckets: int = 64, descending: bool = True) -> DataFrame:
    """Gapped rank, dense rank and row number of ``value`` within each key, without one task per key.

    All values are cut into up to ``buckets`` ranges at approximate percentiles of the whole table. Equal values share
    a range, so ranks inside (key, range) plus the row and distinct-value counts of the key's ranges before it give
    the exact ranks, and a key holding a third of the rows is spread over its ranges. ``row_num`` breaks ties by
    ``tie_breaker``. Rows with a NULL key form one group.
    """
    cuts = df.agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10000)).first()[0] or []
    idx = F.lit(0)
    for cut in sorted(set(cuts)):
        idx = idx + F.coalesce((F.col(value) >= F.lit(cut)).cast("int"), F.lit(0))
    b = df.withColumn("_b", -idx if descending else idx)
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy(*keys, "_b").orderBy(ordered)
    inside_unique = Window.partitionBy(*keys, "_b").orderBy(ordered, *[F.col(c).asc() for c in tie_breaker])
    local = b.select("*", F.rank().over(inside).alias("_r"), F.dense_rank().over(inside).alias("_d"),
                     F.row_number().over(inside_unique).alias("_n"))
    # The last row of a range knows how many rows and values the range has; NULL is no value but ranks as one.
    per_bucket = local.groupBy(*keys, "_b").agg(F.max("_n").alias("_rows"), F.max("_d").alias("_vals"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                                F.coalesce(F.sum("_vals").over(before), F.lit(0)).alias("_vals_before"))
    return (_join_per_bucket(local, offsets, [*keys, "_b"])
            .select(*df.columns, (F.col("_rows_before") + F.col("_r")).cast("int").alias("rnk"),
                    (F.col("_vals_before") + F.col("_d")).cast("int").alias("dense_rnk"),
                    (F.col("_rows_before") + F.col("_n")).cast("int").alias("row_num")))


def first_last(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """The group's first and last ``value`` in ``order`` on every row (whole-partition frame, not the default
    frame, whose last value is the current row's peer)."""
    whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select("*", F.first(value).over(whole).alias(f"first_{value}"),
                     F.last(value).over(whole).alias(f"last_{value}"))


def partition_bounds(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The group minimum and maximum of ``value`` on every row, from a partial aggregate joined back (no window
    holding a whole group)."""
    bounds = df.groupBy(*keys).agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))
    return df.join(bounds, list(keys), "left")

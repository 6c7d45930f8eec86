"""Joins.

Spark picks the physical join: adaptive execution converts a shuffle join into a broadcast join when the runtime size of one side falls under
``spark.sql.autoBroadcastJoinThreshold``, which is a size check made with real statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablecraft.session import checkpoint_dir


#: The largest bound that a cross join accepts: every task holds the small side whole.
CROSS_ROW_LIMIT = 2_000_000


def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join by shared column names, a list of names or a Column condition.

    ``how`` is one of inner, left, right, full, left_semi, left_anti.
    """
    return left.join(right, on, how)


def cross(left: DataFrame, right: DataFrame, right_rows_bound: int) -> DataFrame:
    """Cartesian product with a small right side of at most ``right_rows_bound`` rows.

    The bound is checked against the data (a count that stops after ``right_rows_bound + 1`` rows), then the small
    side is broadcast, so the product streams through the large side with no shuffle.
    """
    if right_rows_bound > CROSS_ROW_LIMIT or right.limit(right_rows_bound + 1).count() > right_rows_bound:
        raise ValueError(f"the right side of a cross join must hold at most {right_rows_bound} rows")
    return left.crossJoin(F.broadcast(right))


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Enrich from a lookup table. Spark broadcasts it when its size, known from its files or measured while the query
    runs, is small enough, and shuffles both sides otherwise."""
    return df.join(dim, on, how)


def join_all(frames: Sequence[DataFrame], keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Combine several frames that share ``keys`` (for instance column slices of one table)."""
    return reduce(lambda a, b: a.join(b, list(keys), how), frames)


def join_as_records(left: DataFrame, right: DataFrame, cond, left_name: str, right_name: str,
                    how: str = "inner") -> DataFrame:
    """Join keeping each side as one nested record column (like a typed ``joinWith``).

    ``cond`` is a function of the two record columns, e.g. ``lambda o, i: o.order_id == i.order_item_order_id``.
    """
    packed_left = left.select(F.struct(*left.columns).alias(left_name))
    packed_right = right.select(F.struct(*right.columns).alias(right_name))
    return packed_left.join(packed_right, cond(F.col(left_name), F.col(right_name)), how)


def join_roles(fact: DataFrame, dim: DataFrame, dim_keys: Sequence[str], roles: Mapping[str, Sequence[str]],
               attrs: Mapping[str, str]) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a role prefix to the fact columns matched to ``dim_keys``; ``attrs`` maps dimension columns to
    output suffixes. Each role adds ``<prefix><suffix>`` columns (NULL when the role has no match).
    """
    out = fact
    for prefix, fact_cols in roles.items():
        d = dim.select(*[F.col(k).alias(f"_{prefix}_k{i}") for i, k in enumerate(dim_keys)],
                       *[F.col(a).alias(f"{prefix}{s}") for a, s in attrs.items()])
        cond = reduce(lambda a, b: a & b,
                      [out[fc] == d[f"_{prefix}_k{i}"] for i, fc in enumerate(fact_cols)])
        out = out.join(d, cond, "left").drop(*[f"_{prefix}_k{i}" for i in range(len(dim_keys))])
    return out


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them all into one partition.

    The rows are range-partitioned on the order columns, numbered inside each partition, and each partition adds
    the row count of the partitions before it (a table with one small row per partition). This gives a gap-free
    global position with one shuffle and no single-task window.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    # Positions must come from one materialised layout: checkpoint it to the shared folder.
    checkpoint_dir(ordered.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_before") + F.col("_mono") - F.col("_first") + 1)
            .drop("_pid", "_mono", "_first", "_before"))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each side in its own order."""
    lp = with_position(left, left_order)
    rp = with_position(right, right_order)
    return lp.join(rp, "position", how)


def join_normalized(left: DataFrame, right: DataFrame, left_key, right_key, how: str = "inner") -> DataFrame:
    """Equi-join on key expressions (trimmed, spliced or prefixed keys), still planned as a hash or sort-merge
    join because both sides are equalities of expressions."""
    lk = left_key(left) if callable(left_key) else left_key
    rk = right_key(right) if callable(right_key) else right_key
    return left.join(right, lk == rk, how)

"""Removing repeated rows.

Feeds deliver some rows twice. When every copy of a key is a whole-row copy, dropping duplicates by the key is the
same as dropping exact copies but shuffles only the key; the result is hash-partitioned by that key, so a later join
or aggregate on it needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct projections onto ``cols``."""
    return (df.select(*cols) if cols else df).distinct()


def _projection(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None) -> DataFrame:
    if not cols:
        return df
    return df.select(*dict.fromkeys([*keys, *cols]))


def once_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are whole-row copies.

    Because copies are equal, a projection that keeps the key followed by ``distinct`` is exact. Unlike a
    ``dropDuplicates(keys)`` (which keeps ``first`` of every other column), it is a plain hash aggregate, filters
    on any column push below it into the scan, and unused columns are never read. Partial aggregation removes
    copies before the shuffle, and hashing every column spreads a hot key over all partitions.
    """
    return _projection(df, keys, cols).distinct()


def once_per_key_clustered(df: DataFrame, cluster: Sequence[str], keys: Sequence[str],
                           cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key, shuffled once by ``cluster`` (columns that are constant among copies).

    The dedup runs right after a single exchange on ``cluster``; a join or aggregate on ``cluster`` that follows
    reuses that partitioning, so the table crosses the network once instead of twice. Use it when ``cluster`` is
    not heavily skewed (an order id, not a product id).
    """
    return _projection(df, [*cluster, *keys], cols).repartition(*cluster).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys stored more than once, with their row count and the number of distinct whole rows (NULL equal to NULL).

    Exact copies are counted first (partial aggregation shrinks them on the map side), then folded per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") > 1))

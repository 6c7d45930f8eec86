"""Changing rows of a stored Parquet table: delete, update and upsert by staged rewrite and swap.

Plain Parquet folders have no row-level changes, so each operation writes the whole new version next to the table
and then swaps it in with two renames on the table's file system. The previous version is kept beside the table as
``<table>.replaced-<stamp>`` rather than deleted; removing old versions is a separate, explicit housekeeping step.
Because the new version is computed from the stored one and written before the swap, a failed run leaves the table
as it was, and replaying the same change gives the same table. A run that stops between the two renames leaves no
table at its path; the next operation on it first moves the replaced version back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def recover(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``, after moving back the version that a stopped swap had put aside."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return True
    aside = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-*"))
    if not aside:
        return False
    latest = max((status.getPath() for status in aside), key=lambda p: int(p.getName().rpartition("-")[2]))
    if not fs.rename(latest, target):
        raise OSError(f"could not move {latest.toString()} back to {path}")
    return True


def replace_table(spark: SparkSession, path: str, new_version: DataFrame) -> DataFrame:
    """Write ``new_version`` to a staging folder beside ``path``, then swap it in; returns the table read back."""
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    new_version.write.mode("errorifexists").parquet(staged)
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if recover(spark, path):
        kept = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{int(time.time() * 1000)}")
        if not fs.rename(target, kept):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not swap {staged} into {path}")
    return spark.read.parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    recover(spark, path)
    return spark.read.parquet(path)


def delete_where(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    current = _stored(spark, path)
    return replace_table(spark, path, current.filter(~F.coalesce(predicate, F.lit(False))))


def update_where(spark: SparkSession, path: str, predicate: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set columns to ``values`` in rows where ``predicate`` is true; other rows and columns are unchanged."""
    current = _stored(spark, path)
    hit = F.coalesce(predicate, F.lit(False))
    changed = current.select(*[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                               for c in current.columns])
    return replace_table(spark, path, changed)


def merged(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows (one per key) whose key has no change, plus one row per changed key.

    Both sides are hash-partitioned by the keys once; rows of a key that is changed are replaced, new keys are
    inserted. Applying the same change set again yields the same table.
    """
    change_rows = changes.select(*target.columns).distinct()
    kept = target.select(*target.columns).distinct().join(change_rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(change_rows)


def upsert(spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return replace_table(spark, path, merged(_stored(spark, path), changes, keys))

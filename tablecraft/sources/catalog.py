"""Catalog tables and partitioned folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.session import configure


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Create, replace or append to a catalog table (external when ``path`` is given)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert into an existing table by column position (its own column order)."""
    df.write.insertInto(name, overwrite=overwrite)


def overwrite_partitions(df: DataFrame, path: str, cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite); others stay."""
    configure(df.sparkSession)
    df.write.mode("overwrite").partitionBy(*cols).format(fmt).save(path)


GRAINS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM"}


def append_partitions(df: DataFrame, path: str, ts: str, grain: str = "day", name: str = "dt",
                      fmt: str = "parquet") -> None:
    """Append rows into hour, day or month folders derived from a timestamp column."""
    (df.withColumn(name, F.date_format(F.col(ts), GRAINS[grain])).write.mode("append").partitionBy(name)
     .format(fmt).save(path))


def from_records(spark: SparkSession, rows: list, schema: StructType | str):
    """A small table from local rows (tuples, dicts or Rows), for dimensions and lookups that fit on the driver."""
    configure(spark)
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and check columns by name against a declared record type (missing columns raise)."""
    return df.to(schema)

"""Intermediate tables in the shared working folder.

A staged table cuts the lineage: a lost executor costs a re-read, not a recomputation of everything before it, and
an expensive column (a fingerprint, a token count) is computed once however often it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecraft.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path of the shared folder and return the table read back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

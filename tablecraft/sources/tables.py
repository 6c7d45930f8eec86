"""Loading the warehouse tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Loading never infers anything: Parquet carries
its schema, and Spark prunes columns and pushes filters into the scan for whatever the plan later selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a DataFrame."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))

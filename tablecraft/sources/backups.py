"""Retention of dated backup partitions.

Backups are a table partitioned by a date column. The report classifies every partition as 'kept' or 'expired'
from its age at ``as_of``; it deletes nothing. Dropping the expired partitions is a separate, explicit operation
owned by whoever runs the retention policy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expiry_report(backups: DataFrame, date_col: str, as_of: dt.date, expire_from_days: int = 8,
                  expire_to_days: int = 14) -> DataFrame:
    """One row per partition date with its row count and status: 'expired' when
    ``as_of - expire_to_days <= date <= as_of - expire_from_days``, else 'kept'.

    Counting is one grouped aggregate over the partition column, which Spark answers from the folder layout and
    file footers without reading data columns.
    """
    lo = F.date_sub(F.lit(as_of), expire_to_days)
    hi = F.date_sub(F.lit(as_of), expire_from_days)
    d = F.col(date_col)
    return (backups.groupBy(d.alias("dt")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("status", F.when(F.col("dt").between(lo, hi), F.lit("expired")).otherwise(F.lit("kept"))))


def archive_by_day(df: DataFrame, path: str, epoch_col: str, date_col: str = "dt") -> None:
    """Append rows into daily partitions by the UTC date of an epoch-seconds column.

    The rows of a day are gathered first, so a day gets one file and not one from every task; Spark splits a day that is
    too large for one task.
    """
    dated = df.withColumn(date_col, F.to_date(F.timestamp_seconds(epoch_col)))
    dated.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)

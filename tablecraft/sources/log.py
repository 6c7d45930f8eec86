"""Reading a partitioned message log (topic, partition, offset, timestamp, key, value).

A log table has the columns a log reader returns. Start positions are small tables with one row per log partition,
so they are broadcast: their size is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.json import to_json_object

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def parse_offsets(spec: str) -> list[tuple[str, int, int]]:
    """``topic:partition:offset,...`` as a list of (topic, partition, offset)."""
    out = []
    for part in spec.split(","):
        part = part.strip()
        if not part:
            continue
        topic, partition, offset = part.rsplit(":", 2)
        out.append((topic, int(partition), int(offset)))
    return out


def replay_from_offsets(spark: SparkSession, log: DataFrame, spec: str) -> DataFrame:
    """Records of the listed partitions at or after each start offset, through the latest record.

    The list becomes a filter on the scan, which skips files and row groups of other partitions and offsets.
    """
    wanted = [(F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= start)
              for topic, partition, start in parse_offsets(spec)]
    return log.filter(reduce(or_, wanted, F.lit(False))).select(*LOG_COLUMNS)


def offsets_for_time(log: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Per partition, the first offset whose timestamp is at or after ``since``; partitions with none are absent."""
    at = F.lit(since).cast("timestamp")
    return (log.filter(F.col("timestamp") >= at).groupBy("topic", "partition")
            .agg(F.min("offset").alias("start_offset")))


def replay_from_timestamp(log: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Every record of each partition from its first offset at or after ``since`` (later records with earlier
    timestamps included)."""
    starts = offsets_for_time(log, since)
    return (log.join(F.broadcast(starts), ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start_offset")).select(*LOG_COLUMNS))


def as_messages(df, key_col: str, value_cols) -> DataFrame:
    """Rows as keyed messages: ``key`` is the key column as text, ``value`` compact JSON of ``value_cols``."""
    return df.select(F.col(key_col).cast("string").alias("key"), to_json_object(value_cols).alias("value"))


def publish(messages: DataFrame, topic: str, path: str | None = None, servers: str | None = None) -> None:
    """Publish keyed messages to a topic.

    With ``servers`` the messages go to a Kafka topic through Spark's Kafka sink; otherwise they are appended to a
    log table folder at ``path`` (Parquet, partitioned by topic), which readers of this module can replay.
    """
    if servers:
        (messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("publish needs servers or a path")
    messages.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(path)


def kafka_offset_options(spec: str, servers: str) -> dict[str, str]:
    """Spark Kafka source options that read the listed partitions from their start offsets to the latest record
    (``assign`` plus ``startingOffsets`` as JSON)."""
    import json
    starts: dict[str, dict[str, int]] = {}
    for topic, partition, offset in parse_offsets(spec):
        starts.setdefault(topic, {})[str(partition)] = offset
    assign = {t: sorted(int(p) for p in parts) for t, parts in starts.items()}
    return {"kafka.bootstrap.servers": servers, "assign": json.dumps(assign), "startingOffsets": json.dumps(starts),
            "endingOffsets": "latest"}


def kafka_time_options(topics: list[str], since: dt.datetime, servers: str) -> dict[str, str]:
    """Spark Kafka source options that start every partition at its first offset at or after ``since``; partitions
    with no such offset start at the latest offset, so they contribute nothing."""
    millis = int(since.replace(tzinfo=since.tzinfo or dt.timezone.utc).timestamp() * 1000)
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingTimestamp": str(millis),
            "startingOffsetsByTimestampStrategy": "latest", "endingOffsets": "latest"}


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A bounded Kafka read with the log columns (key and value as text); needs Spark's Kafka connector."""
    raw = spark.read.format("kafka").options(**options).load()
    return raw.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))

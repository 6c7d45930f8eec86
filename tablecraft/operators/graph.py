"""Connected components of a link table, as joins and aggregates.

Every round rewires each node first to the smallest node among its neighbours (for larger neighbours), then to the
smallest of its smaller neighbours. Chains shorten to stars in a number of rounds that grows with the logarithm of
their length, and no task ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import work_path


def _stored(links: DataFrame) -> DataFrame:
    """The links written to the shared folder and read back, so that a round doesn't repeat the ones before it."""
    path = work_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, keep_lone: bool = False) -> DataFrame:
    """(``id``, ``component_id``) for every id that has a link, where ``component_id`` is the smallest id reachable.

    ``links`` has the two ids in its first two columns, in any order; they can be of any type that has an order, such as
    a struct of several columns. Repeated links and links with a null end change nothing. An id that is linked only to
    itself is left out, or with ``keep_lone`` a component of its own.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    whole = links.where(a.isNotNull() & b.isNotNull())
    links = _stored(whole.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        wide = (both.where("other > node").join(smallest, "node")
                .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = (wide.join(lowest, "high").where("low > least")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = _stored(narrow.union(lowest.toDF("high", "low")).distinct())
        before, now = now, _state(links)
    found = links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        links.select("low", "low").distinct())
    if keep_lone:
        lone = whole.where(a == b).select(a.alias("id")).distinct().join(found, "id", "left_anti")
        found = found.union(lone.select("id", "id"))
    return found

"""What customers do over time and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import load


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month (``cohort``) order again ``months_later``.

    One row for every month from the cohort's own up to the latest order month, also where nobody ordered. A customer's
    months are gathered in a set, which is as small as the calendar whatever the number of orders.
    """
    month = F.trunc(F.try_to_timestamp("order_date").cast("date"), "month")
    months = orders.select("order_customer_id", month.alias("month")).where("month IS NOT NULL")
    later = lambda end: F.months_between(end, "cohort").cast("int")
    customers = months.groupBy("order_customer_id").agg(F.collect_set("month").alias("months")).select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = customers.groupBy("cohort", later("month").alias("months_later")).agg(F.count("*").alias("customers"))
    latest = months.agg(F.max("month").alias("latest"))
    grid = (active.where("months_later = 0").select("cohort", F.col("customers").alias("cohort_size"))
            .join(F.broadcast(latest), F.col("cohort") <= F.col("latest"))
            .select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), later("latest"))).alias("months_later")))
    count = F.coalesce("customers", F.lit(0))
    return grid.join(active, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", count.alias("customers"), "cohort_size", (count / F.col("cohort_size")).alias("share"))


def product_affinities(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how many ``baskets`` hold both and each, the share of either
    one's baskets that hold the other (``confidence_ab``, ``confidence_ba``), and ``lift``, how much more often they are
    bought together than by chance."""
    lines = items.select(F.col("order_item_order_id").alias("basket"), F.col("order_item_product_id").alias("product"))
    baskets = lines.groupBy("basket").agg(F.array_sort(F.collect_set("product")).alias("products"))
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*").alias("total"))
    first = baskets.select("products", F.posexplode("products").alias("i", "product_a"))
    rest = F.slice("products", F.col("i") + 2, F.size("products"))
    pairs = (first.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b")
             .agg(F.count("*").alias("baskets")))
    of = lambda side: singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    found = pairs.join(of("a"), "product_a").join(of("b"), "product_b").join(F.broadcast(total), F.col("baskets") > 0)
    a, b, both = F.col("baskets_a"), F.col("baskets_b"), F.col("baskets")
    return found.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", (both / a).alias("confidence_ab"),
                        (both / b).alias("confidence_ba"), (both * F.col("total") / (a * b)).alias("lift"))


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(load(spark, data_dir, "shop_orders"))


def run_product_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_affinities(load(spark, data_dir, "order_items"))


RETENTION_SQL = """
WITH m AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', CAST(order_date AS TIMESTAMP))::DATE AS month
           FROM shop_orders WHERE order_date IS NOT NULL),
f AS (SELECT c, min(month) AS cohort FROM m GROUP BY c),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
g AS (SELECT cohort, cohort_size, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS INT)
      AS months_later FROM s),
n AS (SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS customers
      FROM m JOIN f USING (c) GROUP BY ALL)
SELECT cohort, months_later, coalesce(customers, 0) AS customers, cohort_size, coalesce(customers, 0) / cohort_size AS share
FROM g LEFT JOIN n USING (cohort, months_later)
"""

AFFINITIES_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets, any_value(nx.n) AS baskets_a, any_value(ny.n) AS baskets_b,
  count(*) / any_value(nx.n) AS confidence_ab, count(*) / any_value(ny.n) AS confidence_ba,
  count(*) * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b AS x JOIN b AS y ON x.o = y.o AND x.p < y.p JOIN n AS nx ON nx.p = x.p JOIN n AS ny ON ny.p = y.p
GROUP BY x.p, y.p
"""

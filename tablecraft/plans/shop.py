"""Web-shop orders and item lines.

Orders and items are delivered with some whole-row repeats: every job first keeps one row per ``order_id`` and one
per ``order_item_id``. Statuses arrive in mixed case and padded, so status tests compare ``upper(trim(status))``
unless a job says it compares the text as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from tablecraft.functions.money import to_cents
from tablecraft.functions.text import normalized
from tablecraft.operators import aggregates, dedup, joins, windows
from tablecraft.sources.lines import Field
from tablecraft.sources.tables import load

ORDERS_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("order_date", StringType()),
    StructField("order_customer_id", LongType()), StructField("order_status", StringType())])

#: An exported order as a text line.
ORDER_LINE_FIELDS = [Field("order_id", "bigint"),
                     Field("order_date", "timestamp", optional=True, time_format="yyyy-MM-dd HH:mm:ss.S"),
                     Field("order_customer_id", "bigint"), Field("order_status", "string", optional=True)]
ITEMS_SCHEMA = StructType([
    StructField("order_item_id", LongType()), StructField("order_item_order_id", LongType()),
    StructField("order_item_product_id", LongType()), StructField("order_item_quantity", IntegerType()),
    StructField("order_item_subtotal", FloatType()), StructField("order_item_price", FloatType())])

ORDER_COLUMNS = ORDERS_SCHEMA.fieldNames()


def unique_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """Orders once per ``order_id`` (optionally only ``cols``), hash-partitioned by ``order_id``."""
    return dedup.once_per_key_clustered(orders, ["order_id"], [], cols or None)


def unique_items(items: DataFrame, *cols: str) -> DataFrame:
    """Items once per ``order_item_id`` (optionally only ``cols``)."""
    return dedup.once_per_key(items, ["order_item_id"], cols or None)


def items_by_order(items: DataFrame, *cols: str) -> DataFrame:
    """Items once per ``order_item_id``, shuffled once by order id so a join on it reuses the partitioning."""
    return dedup.once_per_key_clustered(items, ["order_item_order_id"], ["order_item_id"], cols or None)


def _orders_items(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "shop_orders"), load(spark, data_dir, "order_items")


# ---------------------------------------------------------------------------------------------------------------
# Revenue per order date

def daily_revenue(orders: DataFrame, items: DataFrame, status: str = "COMPLETE") -> DataFrame:
    """Sum of item subtotals (as double) of orders in ``status`` per order date text."""
    done = unique_orders(orders).filter((normalized("order_status") == status) & F.col("order_date").isNotNull())
    lines = items_by_order(items, "order_item_subtotal")
    joined = done.select("order_id", "order_date").join(
        lines.select(F.col("order_item_order_id").alias("order_id"), "order_item_subtotal"), "order_id")
    return joined.groupBy("order_date").agg(F.sum(F.col("order_item_subtotal").cast("double")).alias("revenue"))


def daily_revenue_from_text(spark: SparkSession, orders_path: str, items_path: str, out_path: str) -> DataFrame:
    """The daily revenue job over comma-separated text files with declared schemas.

    The result is written as one comma-separated text output sorted by date, replacing any earlier output; the
    result has one row per date, so it is report-sized.
    """
    from tablecraft.sources.files import read_csv, write_single_csv
    orders = read_csv(spark, orders_path, ORDERS_SCHEMA, header=False)
    items = read_csv(spark, items_path, ITEMS_SCHEMA, header=False)
    result = daily_revenue(orders, items)
    write_single_csv(result, out_path, order=["order_date"])
    return read_csv(spark, out_path, result.schema, header=False)


DAILY_REVENUE_SQL = """
SELECT o.order_date, sum(CAST(i.order_item_subtotal AS DOUBLE)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_item_order_id = o.order_id
WHERE upper(trim(o.order_status)) = 'COMPLETE' AND o.order_date IS NOT NULL
GROUP BY o.order_date
"""


def quarterly_running_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Running revenue and running daily average within each calendar quarter, in date order."""
    from pyspark.sql.window import Window
    daily = daily_revenue(orders, items).filter(F.col("revenue").isNotNull())
    day = F.to_date(F.substring("order_date", 1, 10))
    daily = daily.withColumn("quarter", F.concat(F.year(day).cast("string"), F.lit("-Q"),
                                                 F.quarter(day).cast("string")))
    w = Window.partitionBy("quarter").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_date", "quarter", "revenue", F.sum("revenue").over(w).alias("running_revenue"),
                        (F.sum("revenue").over(w) / F.count(F.lit(1)).over(w)).alias("running_avg"))


QUARTERLY_RUNNING_REVENUE_SQL = f"""
WITH d AS ({DAILY_REVENUE_SQL}),
q AS (SELECT order_date, revenue,
             CAST(year(CAST(substr(order_date, 1, 10) AS DATE)) AS VARCHAR) || '-Q' ||
             CAST(quarter(CAST(substr(order_date, 1, 10) AS DATE)) AS VARCHAR) AS quarter
      FROM d WHERE revenue IS NOT NULL)
SELECT order_date, quarter, revenue,
       sum(revenue) OVER w AS running_revenue,
       sum(revenue) OVER w / count(*) OVER w AS running_avg
FROM q WINDOW w AS (PARTITION BY quarter ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def daily_status_counts(orders: DataFrame, items: DataFrame, statuses=("CLOSED", "COMPLETE"),
                        first_day: str = "2024-01-01", last_day: str = "2024-03-31") -> DataFrame:
    """Item lines per order day for orders in ``statuses`` between two days (inclusive), in one join and one
    aggregate rather than one query per day."""
    day = F.substring("order_date", 1, 10)
    chosen = (unique_orders(orders)
              .filter(normalized("order_status").isin(*statuses) & day.between(first_day, last_day))
              .select("order_id", F.to_date(day).alias("order_day")))
    lines = items_by_order(items, "order_item_order_id").select(F.col("order_item_order_id").alias("order_id"))
    return chosen.join(lines, "order_id").groupBy("order_day").agg(F.count(F.lit(1)).alias("item_count"))


DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_day, count(*) AS item_count
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_item_order_id = o.order_id
WHERE upper(trim(o.order_status)) IN ('CLOSED', 'COMPLETE')
  AND substr(o.order_date, 1, 10) BETWEEN '2024-01-01' AND '2024-03-31'
GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------------------------
# Joins of orders and items

def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.select(F.col("order_item_order_id").alias("order_id"))
    return unique_orders(orders).join(lines, "order_id", "left_anti").select(*ORDER_COLUMNS)


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.select(F.col("order_item_order_id").alias("order_id"))
    return unique_orders(orders).join(lines, "order_id", "left_semi").select(*ORDER_COLUMNS)


ORDERS_WITH_ITEMS_SQL = """
SELECT DISTINCT * FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def order_item_coverage(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Full outer comparison of order ids known to orders and named by items, with distinct item counts."""
    known = orders.select("order_id").distinct().withColumn("in_orders", F.lit(True))
    named = (items_by_order(items, "order_item_order_id").groupBy(F.col("order_item_order_id").alias("order_id"))
             .agg(F.count(F.lit(1)).alias("item_count")))
    return known.join(named, "order_id", "full").select(
        "order_id", F.coalesce("in_orders", F.lit(False)).alias("in_orders"),
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))


ORDER_ITEM_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
     i AS (SELECT order_item_order_id AS order_id, count(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1)
SELECT coalesce(o.order_id, i.order_id) AS order_id, o.order_id IS NOT NULL AS in_orders,
       coalesce(i.n, 0) AS item_count
FROM o FULL OUTER JOIN i ON o.order_id = i.order_id
"""


def orders_right_join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items right-joined to orders: every order, with its items or one row of NULL item columns."""
    lines = items_by_order(items, "order_item_subtotal").select(
        F.col("order_item_order_id").alias("order_id"), "order_item_id", "order_item_subtotal")
    return lines.join(unique_orders(orders).select("order_id", "order_status"), "order_id", "right").select(
        "order_id", "order_status", "order_item_id", "order_item_subtotal")


ORDERS_RIGHT_JOIN_ITEMS_SQL = """
SELECT o.order_id, o.order_status, i.order_item_id, i.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_items) i
RIGHT JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_item_order_id = o.order_id
"""


def orders_except_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    from tablecraft.operators.sets import except_distinct
    return except_distinct(orders.select("order_id"),
                           items.select(F.col("order_item_order_id").alias("order_id")))


ORDERS_EXCEPT_ITEMS_SQL = """
SELECT order_id FROM shop_orders EXCEPT SELECT order_item_order_id FROM order_items
"""


def order_item_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Matched orders and items, each side kept as one nested record."""
    o = unique_orders(orders).select("order_id", "order_status")
    i = items_by_order(items).select("order_item_id", "order_item_subtotal", "order_item_order_id")
    pairs = joins.join_as_records(o, i, lambda a, b: a["order_id"] == b["order_item_order_id"], "o", "i")
    return pairs.select("o", F.struct("i.order_item_id", "i.order_item_subtotal").alias("i"))


def co_partitioned_order_join(orders_bucketed: DataFrame, items_bucketed: DataFrame) -> DataFrame:
    """Inner join of orders and items read from tables bucketed and sorted by order id (no shuffle of either).

    The merge hint keeps the bucket-by-bucket sort-merge join even when one side is small enough to broadcast, so
    the plan is the same at every scale.
    """
    cond = items_bucketed["order_item_order_id"] == orders_bucketed["order_id"]
    return items_bucketed.join(orders_bucketed.hint("merge"), cond) \
        .select("order_item_id", "order_id", "order_status", "order_item_product_id", "order_item_subtotal")


CO_PARTITIONED_ORDER_JOIN_SQL = """
SELECT i.order_item_id, o.order_id, o.order_status, i.order_item_product_id, i.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON i.order_item_order_id = o.order_id
"""

ORDER_ITEM_PAIRS_FLAT_SQL = """
SELECT o.order_id, o.order_status, i.order_item_id, i.order_item_subtotal
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o
  ON i.order_item_order_id = o.order_id
"""


def zip_orders_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pair the i-th distinct order id with the i-th distinct item id, both ascending."""
    left = orders.select("order_id").distinct()
    right = items.select("order_item_id").distinct()
    return joins.zip_by_position(left, right, ["order_id"], ["order_item_id"]).select(
        "position", "order_id", "order_item_id")


ZIP_BY_POSITION_SQL = """
WITH l AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS position
           FROM (SELECT DISTINCT order_id FROM shop_orders)),
     r AS (SELECT order_item_id, row_number() OVER (ORDER BY order_item_id) AS position
           FROM (SELECT DISTINCT order_item_id FROM order_items))
SELECT l.position, l.order_id, r.order_item_id FROM l JOIN r USING (position)
"""


# ---------------------------------------------------------------------------------------------------------------
# Aggregates over items

def product_quantity_totals(items: DataFrame) -> DataFrame:
    return (unique_items(items, "order_item_product_id", "order_item_quantity")
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum("order_item_quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("item_count")))


PRODUCT_QUANTITY_TOTALS_SQL = """
SELECT order_item_product_id AS product_id, CAST(sum(order_item_quantity) AS BIGINT) AS total_quantity,
       count(*) AS item_count
FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
"""


def order_product_lists(items: DataFrame) -> DataFrame:
    return (items_by_order(items, "order_item_product_id").groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(aggregates.sorted_list("order_item_product_id").alias("products")))


def top_products_by_lines(items: DataFrame, k: int = 10) -> DataFrame:
    counts = unique_items(items, "order_item_product_id").groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("item_count"))
    top = aggregates.top_k(counts, [F.col("item_count").desc(), F.col("product_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "product_id", "item_count")


TOP_PRODUCTS_BY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY item_count DESC, product_id) AS INTEGER) AS rank, product_id, item_count
FROM (SELECT order_item_product_id AS product_id, count(*) AS item_count
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
ORDER BY item_count DESC, product_id LIMIT 10
"""


def subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Lines whose subtotal is not quantity x price, compared in whole cents."""
    i = unique_items(items)
    price_cents = to_cents("order_item_price")
    sub_cents = to_cents("order_item_subtotal")
    expected_cents = F.col("order_item_quantity").cast("bigint") * price_cents
    return (i.filter(F.col("order_item_subtotal").isNotNull() & (sub_cents != expected_cents))
            .select("order_item_id", (expected_cents / 100).alias("expected"),
                    F.col("order_item_subtotal").cast("double").alias("subtotal"),
                    (F.abs(sub_cents - expected_cents) / 100).alias("difference")))


SUBTOTAL_MISMATCHES_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT order_item_id, order_item_subtotal,
             CAST(order_item_quantity AS BIGINT) * CAST(round(CAST(order_item_price AS DOUBLE) * 100) AS BIGINT) AS e,
             CAST(round(CAST(order_item_subtotal AS DOUBLE) * 100) AS BIGINT) AS s
      FROM i WHERE order_item_subtotal IS NOT NULL)
SELECT order_item_id, e / 100 AS expected, CAST(order_item_subtotal AS DOUBLE) AS subtotal,
       abs(s - e) / 100 AS difference
FROM c WHERE s <> e
"""


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with at least one non-NULL subtotal: its customer, date and total in cents (exact)."""
    cents = (items_by_order(items, "order_item_subtotal").groupBy(F.col("order_item_order_id").alias("order_id"))
             .agg(F.sum(to_cents("order_item_subtotal")).alias("total_cents"))
             .filter(F.col("total_cents").isNotNull()))
    return unique_orders(orders).join(cents, "order_id")


def order_value_ranks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank each customer's orders by total (descending): ties share a rank; ``row_num`` breaks them by order id.

    Ranks are computed per customer and value range, so a customer with a very large share of the orders does not
    sort in one task.
    """
    totals = order_totals(orders, items).select("order_customer_id", "order_id", "total_cents")
    ranked = windows.bucketed_ranks(totals, ["order_customer_id"], "total_cents", ["order_id"])
    return ranked.select("order_customer_id", "order_id", (F.col("total_cents") / 100).alias("order_total"),
                         "rnk", "dense_rnk", "row_num")


ORDER_TOTALS_SQL = """
SELECT o.order_id, o.order_customer_id, o.order_date, t.total_cents
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT order_item_order_id AS order_id,
             CAST(sum(CAST(round(CAST(order_item_subtotal AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS total_cents
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1) t ON t.order_id = o.order_id
WHERE t.total_cents IS NOT NULL
"""

ORDER_VALUE_RANKS_SQL = f"""
SELECT order_customer_id, order_id, total_cents / 100 AS order_total,
       CAST(rank() OVER (PARTITION BY order_customer_id ORDER BY total_cents DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY order_customer_id ORDER BY total_cents DESC) AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY order_customer_id ORDER BY total_cents DESC, order_id)
            AS INTEGER) AS row_num
FROM ({ORDER_TOTALS_SQL})
"""


def running_customer_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Running spend per customer in order-date order; orders on the same date share one total."""
    totals = order_totals(orders, items).filter(F.col("order_date").isNotNull())
    running = windows.running_sum_by_peers(totals, ["order_customer_id"], "order_date", "total_cents",
                                           bucket=F.substring("order_date", 1, 10), name="running_cents")
    return running.select("order_customer_id", "order_id", "order_date",
                          (F.col("total_cents") / 100).alias("order_total"),
                          (F.col("running_cents") / 100).alias("running_total"))


RUNNING_CUSTOMER_SPEND_SQL = f"""
SELECT order_customer_id, order_id, order_date, total_cents / 100 AS order_total,
       sum(total_cents) OVER (PARTITION BY order_customer_id ORDER BY order_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100 AS running_total
FROM ({ORDER_TOTALS_SQL}) WHERE order_date IS NOT NULL
"""


# ---------------------------------------------------------------------------------------------------------------
# Orders alone

def order_status_groups(orders: DataFrame) -> DataFrame:
    """Label each order with the first status rule that matches."""
    from tablecraft.functions.rules import first_match
    s = normalized("order_status")
    rules = [
        (s.isNull(), "unknown"),
        (s.isin("COMPLETE", "CLOSED"), "done"),
        (s.isin("PENDING", "PENDING_PAYMENT", "PAYMENT_REVIEW", "ON_HOLD", "PROCESSING"), "open"),
        (s.isin("CANCELED", "SUSPECTED_FRAUD"), "stopped"),
        (F.col("order_date") < "2023-06-01", "old"),
    ]
    return unique_orders(orders).select("order_id", "order_status", first_match(rules).alias("status_group"))


ORDER_STATUS_GROUPS_SQL = """
SELECT order_id, order_status,
  CASE WHEN upper(trim(order_status)) IS NULL THEN 'unknown'
       WHEN upper(trim(order_status)) IN ('COMPLETE', 'CLOSED') THEN 'done'
       WHEN upper(trim(order_status)) IN ('PENDING', 'PENDING_PAYMENT', 'PAYMENT_REVIEW', 'ON_HOLD', 'PROCESSING')
         THEN 'open'
       WHEN upper(trim(order_status)) IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 'stopped'
       WHEN order_date < '2023-06-01' THEN 'old' END AS status_group
FROM (SELECT DISTINCT * FROM shop_orders)
"""


def orders_not_in_statuses(orders: DataFrame, excluded=("CANCELED", "SUSPECTED_FRAUD")) -> DataFrame:
    """Orders whose status, compared exactly, is not excluded; orders with no status stay."""
    s = F.col("order_status")
    return unique_orders(orders).filter(s.isNull() | ~s.isin(*excluded)).select(*ORDER_COLUMNS)


ORDERS_NOT_IN_STATUSES_SQL = """
SELECT DISTINCT * FROM shop_orders
WHERE order_status IS NULL OR order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
"""


def order_status_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY order_status
"""


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    return dedup.duplicate_keys(orders, ["order_id"])


DUPLICATE_ORDER_KEYS_SQL = """
WITH r AS (SELECT order_id, count(*) AS c FROM shop_orders GROUP BY order_id),
     d AS (SELECT order_id, count(*) AS c FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1)
SELECT r.order_id, r.c AS row_count, d.c AS distinct_rows FROM r JOIN d USING (order_id) WHERE r.c > 1
"""


def held_orders(orders: DataFrame, since: str = "2024-12-01") -> DataFrame:
    return unique_orders(orders).filter((normalized("order_status") == "ON_HOLD")
                                        & (F.substring("order_date", 1, 10) >= since)).select(*ORDER_COLUMNS)


HELD_ORDERS_SQL = """
SELECT DISTINCT * FROM shop_orders
WHERE upper(trim(order_status)) = 'ON_HOLD' AND substr(order_date, 1, 10) >= '2024-12-01'
"""


def revenue_per_customer_sql(spark: SparkSession, orders: DataFrame, items: DataFrame,
                             statuses=("COMPLETE", "CLOSED"), since: str = "2024-01-01") -> DataFrame:
    """Parameterised SQL over session views: revenue per customer for a status list since a date.

    The list and the date are bound as named parameters, never spliced into the SQL text.
    """
    unique_orders(orders).createOrReplaceTempView("orders_v")
    unique_items(items).createOrReplaceTempView("items_v")
    return spark.sql(
        """
        WITH chosen AS (
          SELECT o.order_id, o.order_customer_id FROM orders_v o
          WHERE array_contains(:statuses, o.order_status) AND substring(o.order_date, 1, 10) >= :since)
        SELECT c.order_customer_id, count(DISTINCT c.order_id) AS orders,
               sum(CAST(i.order_item_subtotal AS DOUBLE)) AS revenue
        FROM chosen c JOIN items_v i ON i.order_item_order_id = c.order_id
        GROUP BY c.order_customer_id
        """,
        args={"statuses": F.array(*[F.lit(s) for s in statuses]), "since": since})


SQL_OVER_VIEWS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_customer_id, count(DISTINCT o.order_id) AS orders,
       sum(CAST(i.order_item_subtotal AS DOUBLE)) AS revenue
FROM o JOIN i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND substr(o.order_date, 1, 10) >= '2024-01-01'
GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder

def run_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_status_counts(*_orders_items(spark, data_dir))


def run_orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_items(*_orders_items(spark, data_dir))


def run_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_items(*_orders_items(spark, data_dir))


def run_order_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_item_coverage(*_orders_items(spark, data_dir))


def run_orders_right_join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_right_join_items(*_orders_items(spark, data_dir))


def run_orders_except_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_except_items(*_orders_items(spark, data_dir))


def run_order_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_item_pairs(*_orders_items(spark, data_dir))


def run_zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_orders_items(*_orders_items(spark, data_dir))


def run_product_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_quantity_totals(load(spark, data_dir, "order_items"))


def run_order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_product_lists(load(spark, data_dir, "order_items"))


def run_top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_lines(load(spark, data_dir, "order_items"))


def run_subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtotal_mismatches(load(spark, data_dir, "order_items"))


def run_order_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_value_ranks(*_orders_items(spark, data_dir))


def run_running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_customer_spend(*_orders_items(spark, data_dir))


def run_quarterly_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_running_revenue(*_orders_items(spark, data_dir))


def run_order_status_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_groups(load(spark, data_dir, "shop_orders"))


def run_orders_not_in_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_not_in_statuses(load(spark, data_dir, "shop_orders"))


def run_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_counts(load(spark, data_dir, "shop_orders"))


def run_duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_order_keys(load(spark, data_dir, "shop_orders"))


def run_sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_customer_sql(spark, *_orders_items(spark, data_dir))


# ---------------------------------------------------------------------------------------------------------------
# Stored layouts and outputs

def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store a table bucketed and sorted by ``key`` as an external catalog table at ``path``.

    Two tables bucketed by their join keys into the same number of buckets join bucket by bucket: Spark plans a
    sort-merge join with no exchange and no sort on either side.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path)
     .mode("overwrite").saveAsTable(table))
    return df.sparkSession.table(table)


def run_co_partitioned_order_join(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    from tablecraft.session import work_path
    orders, items = _orders_items(spark, data_dir)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ob = save_bucketed(unique_orders(orders, "order_status"), "orders_by_order_id", "order_id", n,
                       work_path(spark, "orders-bucketed"))
    ib = save_bucketed(unique_items(items, "order_item_order_id", "order_item_product_id", "order_item_subtotal"),
                       "items_by_order_id", "order_item_order_id", n, work_path(spark, "items-bucketed"))
    return co_partitioned_order_join(ob, ib)


def order_messages(orders: DataFrame) -> DataFrame:
    """Every stored order row as a keyed message: the order id as text and the row as compact JSON."""
    from tablecraft.sources.log import as_messages
    return as_messages(orders, "order_id", ORDER_COLUMNS)


def run_publish_order_messages(spark: SparkSession, data_dir: str, topic: str = "shop-orders",
                               servers: str | None = None) -> DataFrame:
    """Publish the orders to the ``shop-orders`` topic (a Kafka topic with ``servers``, else a log table folder)."""
    from tablecraft.session import work_path
    from tablecraft.sources.log import publish
    messages = order_messages(load(spark, data_dir, "shop_orders"))
    publish(messages, topic, path=None if servers else work_path(spark, "order-messages"), servers=servers)
    return messages


PUBLISH_ORDER_MESSAGES_SQL = """
SELECT CAST(order_id AS VARCHAR) AS key,
  '{' || concat_ws(',', '"order_id":' || order_id,
                   CASE WHEN order_date IS NOT NULL THEN '"order_date":' || to_json(order_date) END,
                   '"order_customer_id":' || order_customer_id,
                   CASE WHEN order_status IS NOT NULL THEN '"order_status":' || to_json(order_status) END) || '}'
  AS value
FROM shop_orders
"""


def run_write_held_orders_if_any(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write recent on-hold orders to Parquet only when there are any; returns the rows written."""
    from tablecraft.session import work_path
    from tablecraft.sources.files import write_if_nonempty
    held = held_orders(load(spark, data_dir, "shop_orders"))
    target = path or work_path(spark, "held-orders")
    if write_if_nonempty(held, target):
        return spark.read.parquet(target)
    return held


# ---------------------------------------------------------------------------------------------------------------
# Catalog and customer profiles

def part_type_stats(part: DataFrame) -> DataFrame:
    """Per product type: highest, lowest and mean list price (2 places) and the number of distinct products."""
    return aggregates.group_stats(part, ["p_type"], "p_retailprice", "p_partkey")


def run_part_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_type_stats(load(spark, data_dir, "part"))


PART_TYPE_STATS_SQL = """
SELECT p_type, max(p_retailprice) AS max_p_retailprice, min(p_retailprice) AS min_p_retailprice,
       round(avg(p_retailprice), 2) AS avg_p_retailprice, count(DISTINCT p_partkey) AS distinct_p_partkey
FROM part GROUP BY p_type
"""

STATUS_GROUP_VALUES = ["done", "open", "stopped"]


def customer_status_pivot(orders: DataFrame) -> DataFrame:
    """Per customer, orders in each status group: all of them and those dated in 2024 ('active'), 0 when none."""
    groups = order_status_groups(orders).join(unique_orders(orders, "order_customer_id", "order_date"), "order_id")
    return aggregates.pivot_counts(groups, ["order_customer_id"], "status_group", STATUS_GROUP_VALUES,
                                   F.substring("order_date", 1, 4) == "2024")


def run_customer_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_status_pivot(load(spark, data_dir, "shop_orders"))


CUSTOMER_STATUS_PIVOT_SQL = f"""
WITH g AS ({ORDER_STATUS_GROUPS_SQL.replace("SELECT order_id, order_status,", "SELECT order_id, order_status, order_customer_id, order_date,")})
SELECT order_customer_id, """ + ", ".join(
    f"count(*) FILTER (WHERE status_group = '{v}' AND substr(order_date, 1, 4) = '2024') AS active_{v}_count, "
    f"count(*) FILTER (WHERE status_group = '{v}') AS {v}_count" for v in STATUS_GROUP_VALUES) + \
    " FROM g GROUP BY order_customer_id"

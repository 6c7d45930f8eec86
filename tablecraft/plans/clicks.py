"""Click log jobs: parsing message values, product rankings, per-user counts, sessions and interests.

A value is usable when it is a valid JSON object; ``user``, ``product``, ``action`` and ``ts`` are read as text
(missing or null gives NULL), the action is lower-cased and ``ts`` (ISO-8601, UTC) becomes a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.json import parse_object, text_fields
from tablecraft.operators import aggregates, joins, windows
from tablecraft.operators.aggregates import count_if
from tablecraft.session import work_path
from tablecraft.sources import log as logsrc
from tablecraft.sources.tables import load

CLICK_FIELDS = ["user", "product", "action", "ts"]
#: A date and a time of day; a cast alone would read a bare time as one of today.
ISO_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z"
CLICK_SCHEMA = text_fields(CLICK_FIELDS)
SESSION_GAP_SECONDS = 1800


def parse_clicks(log: DataFrame) -> DataFrame:
    """Log records with the parsed click: ``parsed`` (true when the value is a JSON object), ``user``,
    ``product``, ``action`` (lower case), ``ts_text`` and ``event_ts`` (NULL when unreadable).

    The message comes out of an ``explode`` of one element, as Spark doesn't move later filters before that. Each of their
    conditions would otherwise parse the text again.
    """
    msg = F.explode(F.array(parse_object("value", CLICK_SCHEMA)))
    return log.select("*", msg.alias("_msg")).select(
        *log.columns, F.col("_msg").isNotNull().alias("parsed"),
        F.col("_msg.user").alias("user"), F.col("_msg.product").alias("product"),
        F.lower(F.col("_msg.action")).alias("action"), F.col("_msg.ts").alias("ts_text"),
        F.when(F.col("_msg.ts").rlike(ISO_TIME), F.col("_msg.ts").try_cast("timestamp")).alias("event_ts"))


def product_action_counts(clicks: DataFrame) -> DataFrame:
    """Browse and click counts per product over parsed records with a product."""
    usable = clicks.filter(F.col("parsed") & F.col("product").isNotNull() & F.col("action").isin("browse", "click"))
    return usable.groupBy("product").agg(count_if(F.col("action") == "browse").alias("browse_count"),
                                         count_if(F.col("action") == "click").alias("click_count"))


def rank_products(counts: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("browse_count").desc(), F.col("click_count").desc(), F.col("product").asc()]
    return aggregates.top_k(counts, order, k).select(F.col("rank").cast("int"), "product", "browse_count",
                                                     "click_count")


def top_products(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most browsed products, then most clicked, then by product text."""
    return rank_products(product_action_counts(parse_clicks(log)), k)


def purchase_funnel(log: DataFrame) -> DataFrame:
    """New visitors of each month and how many of them went on to the cart and to a purchase, at any later time.

    A visitor starts with the earliest ``browse``; the next stages are the earliest ``cart`` from then on and the earliest
    ``purchase`` from that. Each stage is a minimum per visitor, so no task holds a visitor's whole history.
    """
    events = parse_clicks(log).select("user", "action", "event_ts").where(
        F.col("user").isNotNull() & F.col("event_ts").isNotNull())
    of = lambda action: events.where(F.col("action") == action)
    reached = of("browse").groupBy("user").agg(F.min("event_ts").alias("browsed_at"))
    for action, stage, last in (("cart", "carted_at", "browsed_at"), ("purchase", "purchased_at", "carted_at")):
        after = (of(action).join(reached.select("user", last), "user").where(F.col("event_ts") >= F.col(last))
                 .groupBy("user").agg(F.min("event_ts").alias(stage)))
        reached = reached.join(after, "user", "left")
    return reached.groupBy(F.trunc(F.col("browsed_at").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("browsed"), F.count("carted_at").alias("carted"), F.count("purchased_at").alias("purchased"),
        (F.count("purchased_at") / F.count("*")).alias("purchase_share"))


def user_action_counts(log: DataFrame) -> DataFrame:
    """Per user, records, each action's count and distinct products browsed, in one aggregate."""
    c = parse_clicks(log).filter(F.col("parsed") & F.col("user").isNotNull())
    a = F.col("action")
    return c.groupBy("user").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(a == "browse").alias("browse"), count_if(a == "click").alias("click"),
        count_if(a == "cart").alias("cart"), count_if(a == "purchase").alias("purchase"),
        aggregates.count_distinct_if(a == "browse", "product").alias("products_browsed"))


def click_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's sessions: events more than ``gap_seconds`` apart start a new one."""
    events = (parse_clicks(log).filter(F.col("parsed") & F.col("user").isNotNull() & F.col("event_ts").isNotNull())
              .select("user", F.col("event_ts").alias("ts")))
    numbered = windows.sessionize(events, "user", "ts", gap_seconds, bucket_seconds=3600)
    return numbered.groupBy("user", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"))


def visitor_product_interest(log: DataFrame, part: DataFrame) -> DataFrame:
    """Per user and product, the share of the user's records, with the product name (NULL when unknown)."""
    c = parse_clicks(log).filter(F.col("parsed") & F.col("user").isNotNull() & F.col("product").isNotNull())
    pairs = c.groupBy("user", "product").agg(F.count(F.lit(1)).alias("_n"))
    # User totals are their own partial aggregate joined back, so a very active user is not one window task (the
    # join's skewed partitions can be split by adaptive execution).
    totals = pairs.groupBy("user").agg(F.sum("_n").alias("_total"))
    shares = pairs.join(totals, "user").withColumn("interest", F.col("_n") / F.col("_total")).withColumn(
        "_pkey", F.col("product").try_cast("bigint"))
    names = part.select(F.col("p_partkey").alias("_pkey"), F.col("p_name").alias("product_name"))
    return joins.lookup(shares, names, "_pkey", "left").select("user", "product", "product_name", "interest")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder

REPLAY_OFFSETS = "web-clicks:0:10,web-clicks:1:0,web-clicks:5:1000000000000000,app-clicks:2:5"
REPLAY_SINCE = "2024-06-01T00:00:00Z"


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(load(spark, data_dir, "click_log"))


def run_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(load(spark, data_dir, "click_log"))


def run_user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_action_counts(load(spark, data_dir, "click_log"))


def run_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_sessions(load(spark, data_dir, "click_log"))


def run_visitor_product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    result = visitor_product_interest(load(spark, data_dir, "click_log"), load(spark, data_dir, "part"))
    path = work_path(spark, "visitor-interest-json")
    write_json_lines(result, path)
    return spark.read.schema(result.schema).json(path)


def run_replay_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.replay_from_offsets(spark, load(spark, data_dir, "click_log"), REPLAY_OFFSETS)


def run_replay_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.replay_from_timestamp(load(spark, data_dir, "click_log"), REPLAY_SINCE)


# Reference SQL (DuckDB). A value parses when json_valid and it is an object.
PARSED_CLICKS_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value,
       json_extract_string(v, '$.user') AS "user",
       json_extract_string(v, '$.product') AS product,
       lower(json_extract_string(v, '$.action')) AS action,
       TRY_CAST(json_extract_string(v, '$.ts') AS TIMESTAMPTZ) AS event_ts, ok AS parsed
FROM (SELECT *, CASE WHEN ok THEN v0 END AS v
      FROM (SELECT *, coalesce(json_type(v0) = 'OBJECT', false) AS ok
            FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS v0 FROM click_log)))
"""

TOP_PRODUCTS_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL}),
n AS (SELECT product, count(*) FILTER (WHERE action = 'browse') AS browse_count,
             count(*) FILTER (WHERE action = 'click') AS click_count
      FROM c WHERE parsed AND product IS NOT NULL AND action IN ('browse', 'click') GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY browse_count DESC, click_count DESC, product) AS INTEGER) AS rank,
       product, browse_count, click_count
FROM n ORDER BY browse_count DESC, click_count DESC, product LIMIT 10
"""

USER_ACTION_COUNTS_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL})
SELECT "user", count(*) AS records,
       count(*) FILTER (WHERE action = 'browse') AS browse, count(*) FILTER (WHERE action = 'click') AS click,
       count(*) FILTER (WHERE action = 'cart') AS cart, count(*) FILTER (WHERE action = 'purchase') AS purchase,
       count(DISTINCT product) FILTER (WHERE action = 'browse') AS products_browsed
FROM c WHERE parsed AND "user" IS NOT NULL GROUP BY "user"
"""

PURCHASE_FUNNEL_SQL = f"""
WITH c AS (SELECT "user" AS u, action, event_ts AS ts FROM ({PARSED_CLICKS_SQL})
           WHERE parsed AND "user" IS NOT NULL AND event_ts IS NOT NULL),
b AS (SELECT u, min(ts) AS browsed FROM c WHERE action = 'browse' GROUP BY u),
k AS (SELECT u, min(ts) AS carted FROM c JOIN b USING (u) WHERE action = 'cart' AND ts >= browsed GROUP BY u),
p AS (SELECT u, min(ts) AS bought FROM c JOIN k USING (u) WHERE action = 'purchase' AND ts >= carted GROUP BY u)
SELECT CAST(date_trunc('month', browsed) AS DATE) AS month, count(*) AS browsed, count(carted) AS carted,
       count(bought) AS purchased, count(bought) / count(*) AS purchase_share
FROM b LEFT JOIN k USING (u) LEFT JOIN p USING (u) GROUP BY 1
"""

CLICK_SESSIONS_SQL = f"""
WITH c AS (SELECT "user", event_ts AS ts FROM ({PARSED_CLICKS_SQL})
           WHERE parsed AND "user" IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY "user" ORDER BY ts) IS NULL
                       OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY "user" ORDER BY ts)) > 1800
                     THEN 1 ELSE 0 END AS s FROM c),
n AS (SELECT *, sum(s) OVER (PARTITION BY "user" ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS session_no FROM g)
SELECT "user", CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events
FROM n GROUP BY 1, 2
"""

VISITOR_PRODUCT_INTEREST_SQL = f"""
WITH c AS (SELECT * FROM ({PARSED_CLICKS_SQL}) WHERE parsed AND "user" IS NOT NULL AND product IS NOT NULL),
p AS (SELECT "user", product, count(*) AS n FROM c GROUP BY 1, 2)
SELECT p."user", p.product, part.p_name AS product_name, p.n / sum(p.n) OVER (PARTITION BY p."user") AS interest
FROM p LEFT JOIN part ON part.p_partkey = TRY_CAST(p.product AS BIGINT)
"""

REPLAY_FROM_OFFSETS_SQL = """
SELECT l.* FROM click_log l JOIN (VALUES ('web-clicks', 0, 10), ('web-clicks', 1, 0),
  ('web-clicks', 5, 1000000000000000), ('app-clicks', 2, 5)) s(topic, p, start_offset)
  ON l.topic = s.topic AND l."partition" = s.p AND l."offset" >= s.start_offset
"""

REPLAY_FROM_TIMESTAMP_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS start_offset FROM click_log
           WHERE "timestamp" >= TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY 1, 2)
SELECT l.* FROM click_log l JOIN s USING (topic, "partition") WHERE l."offset" >= s.start_offset
"""

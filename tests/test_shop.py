import pytest
from pyspark.sql import functions as F

from tablecraft.plans import shop
from tests.oracle import assert_matches_sql, duckdb_rows, spark_rows, assert_same_rows

CASES = [
    (shop.run_daily_status_counts, shop.DAILY_STATUS_COUNTS_SQL),
    (shop.run_orders_without_items, shop.ORDERS_WITHOUT_ITEMS_SQL),
    (shop.run_orders_with_items, shop.ORDERS_WITH_ITEMS_SQL),
    (shop.run_order_item_coverage, shop.ORDER_ITEM_COVERAGE_SQL),
    (shop.run_orders_right_join_items, shop.ORDERS_RIGHT_JOIN_ITEMS_SQL),
    (shop.run_orders_except_items, shop.ORDERS_EXCEPT_ITEMS_SQL),
    (shop.run_zip_by_position, shop.ZIP_BY_POSITION_SQL),
    (shop.run_product_quantity_totals, shop.PRODUCT_QUANTITY_TOTALS_SQL),
    (shop.run_top_products_by_lines, shop.TOP_PRODUCTS_BY_LINES_SQL),
    (shop.run_subtotal_mismatches, shop.SUBTOTAL_MISMATCHES_SQL),
    (shop.run_order_value_ranks, shop.ORDER_VALUE_RANKS_SQL),
    (shop.run_running_customer_spend, shop.RUNNING_CUSTOMER_SPEND_SQL),
    (shop.run_quarterly_running_revenue, shop.QUARTERLY_RUNNING_REVENUE_SQL),
    (shop.run_order_status_groups, shop.ORDER_STATUS_GROUPS_SQL),
    (shop.run_orders_not_in_statuses, shop.ORDERS_NOT_IN_STATUSES_SQL),
    (shop.run_order_status_counts, shop.ORDER_STATUS_COUNTS_SQL),
    (shop.run_duplicate_order_keys, shop.DUPLICATE_ORDER_KEYS_SQL),
    (shop.run_sql_over_views, shop.SQL_OVER_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_queries_match_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_daily_revenue_matches_sql(spark, mid_dir):
    orders = spark.read.parquet(f"{mid_dir}/shop_orders.parquet")
    items = spark.read.parquet(f"{mid_dir}/order_items.parquet")
    assert_matches_sql(shop.daily_revenue(orders, items), mid_dir, shop.DAILY_REVENUE_SQL)


def test_order_item_pairs_are_nested_matches(spark, mid_dir):
    df = shop.run_order_item_pairs(spark, mid_dir)
    assert df.schema.simpleString() == ("struct<o:struct<order_id:bigint,order_status:string>,"
                                        "i:struct<order_item_id:bigint,order_item_subtotal:float>>")
    flat = df.select("o.order_id", "o.order_status", "i.order_item_id", "i.order_item_subtotal")
    assert_same_rows(spark_rows(flat), duckdb_rows(mid_dir, shop.ORDER_ITEM_PAIRS_FLAT_SQL))


def test_order_product_lists_are_sorted_and_whole(spark, mid_dir):
    df = shop.run_order_product_lists(spark, mid_dir)
    rows = {r.order_id: r.products for r in df.collect()}
    expected = duckdb_rows(mid_dir, "SELECT order_item_order_id, list(order_item_product_id ORDER BY "
                                    "order_item_product_id) FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1")
    assert rows == {k: list(v) for k, v in expected}


def test_status_rules_first_match_wins(spark):
    rows = [(1, "2023-01-01 00:00:00.0", 5, " complete"), (2, "2023-01-01 00:00:00.0", 5, "weird"),
            (3, "2024-01-01 00:00:00.0", 5, "weird"), (4, None, 5, None), (4, None, 5, None)]
    df = spark.createDataFrame(rows, shop.ORDERS_SCHEMA)
    got = {r.order_id: r.status_group for r in shop.order_status_groups(df).collect()}
    assert got == {1: "done", 2: "old", 3: None, 4: "unknown"}


def test_running_spend_ties_share_total(spark):
    orders = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00.0", 7, "X"), (2, "2024-01-01 00:00:00.0", 7, "X"),
         (3, "2024-02-03 00:00:00.0", 7, "X"), (4, None, 7, "X"), (5, "2024-03-01 00:00:00.0", 7, "X")],
        shop.ORDERS_SCHEMA)
    items = spark.createDataFrame(
        [(10, 1, 1, 1, 1.005, 1.0), (11, 2, 1, 1, 2.0, 2.0), (12, 3, 1, 1, 4.0, 4.0), (13, 4, 1, 1, 8.0, 8.0),
         (14, 5, 1, 1, None, 1.0), (14, 5, 1, 1, None, 1.0)],
        shop.ITEMS_SCHEMA)
    got = {r.order_id: r.running_total for r in shop.running_customer_spend(orders, items).collect()}
    assert got == {1: 3.0, 2: 3.0, 3: 7.0}


def test_co_partitioned_join_has_no_exchange(spark, mid_dir):
    df = shop.run_co_partitioned_order_join(spark, mid_dir, buckets=4)
    assert_matches_sql(df, mid_dir, shop.CO_PARTITIONED_ORDER_JOIN_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_order_messages_match_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(shop.run_publish_order_messages(spark, folder), folder, shop.PUBLISH_ORDER_MESSAGES_SQL)


def test_bucketed_ranks_match_plain_windows_on_a_hot_key(spark):
    from pyspark.sql import Window
    from tablecraft.operators.windows import bucketed_ranks
    # One customer holds most rows, with many ties; others have a few orders each.
    rows = [(1, i, (i * 7919) % 50) for i in range(3000)] + [(k, 10000 + k * 10 + j, j % 3) for k in range(2, 40)
                                                             for j in range(5)]
    df = spark.createDataFrame(rows, "cust long, oid long, v long")
    ranked = bucketed_ranks(df, ["cust"], "v", ["oid"], 16)
    got = {r.oid: (r.rnk, r.dense_rnk, r.row_num) for r in ranked.collect()}
    w = Window.partitionBy("cust").orderBy(F.col("v").desc())
    wu = Window.partitionBy("cust").orderBy(F.col("v").desc(), "oid")
    want = {r.oid: (r.a, r.b, r.c) for r in df.select("oid", F.rank().over(w).alias("a"),
                                                      F.dense_rank().over(w).alias("b"),
                                                      F.row_number().over(wu).alias("c")).collect()}
    assert got == want


def test_added_catalog_and_pivot_queries(spark, mid_dir, odd_dir):
    from tablecraft.plans import sensors
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(shop.run_part_type_stats(spark, folder), folder, shop.PART_TYPE_STATS_SQL)
        assert_matches_sql(shop.run_customer_status_pivot(spark, folder), folder, shop.CUSTOMER_STATUS_PIVOT_SQL)
        assert_matches_sql(sensors.run_reading_measure_summary(spark, folder), folder, sensors.MEASURE_SUMMARY_SQL)

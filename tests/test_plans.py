"""Properties of the physical plans: work stays in the JVM, filters reach the scans, and large inputs are never
funnelled through one task."""

import re

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import windows
from tablecraft.plans import clicks, providers, sensors, shop


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(providers.run_providers_name_like(spark, small_dir))
    assert "StringStartsWith(fullname,Ka)" in plan
    plan = plan_of(shop.run_orders_not_in_statuses(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*In\(order_status", plan)
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    devices = spark.read.parquet(f"{small_dir}/devices.parquet")
    cal = spark.read.parquet(f"{small_dir}/dst_calendar.parquet")
    plan = plan_of(sensors.incremental_hours(readings, devices, cal, 1700000000, 1690000000))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(created_uts,1700000000\)", plan)


def test_offsets_filter_the_log_scan(spark, small_dir):
    plan = plan_of(clicks.run_replay_from_offsets(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*partition", plan) and "Join" not in plan


def test_top_k_is_a_bounded_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(shop.run_top_products_by_lines(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_of(clicks.run_top_products(spark, small_dir))


def test_hourly_rollup_shuffles_readings_once(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "devices", "dst_calendar")]
    plan = plan_of(sensors.hourly_means(sensors.localize(*tables)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_a_hot_key_is_spread_over_many_tasks(spark):
    # One made-up sensor sends almost every reading.
    rows = spark.range(0, 40000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(1).alias("k"),
                                        (F.col("id") * 37).alias("t"))
    bucketed = windows._bucketed(rows, ["k"], F.floor(F.col("t") / 3600))
    parts = bucketed.filter("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 4
    got = windows.neighbour_values(rows, ["k"], "t", F.floor(F.col("t") / 3600), "p", "n")
    assert got.filter("k = 1 AND p IS NULL").count() == 1 and got.filter("k = 1 AND n IS NULL").count() == 1


def test_rollup_history_read_is_pushed_to_the_scan(spark, small_dir):
    from tablecraft.plans import sensor_rollup
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    devices = spark.read.parquet(f"{small_dir}/devices.parquet")
    cal = spark.read.parquet(f"{small_dir}/dst_calendar.parquet")
    plan = plan_of(sensor_rollup.history(readings, devices, cal, 1735000000, ["20240102", "20240301"]))
    pushed = re.search(r"FileScan parquet [^\n]*readings[^\n]*PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and "reading_uts" in pushed.group(1) and "created_uts" in pushed.group(1)


def test_daily_revenue_dedup_and_join_share_exchanges(spark, small_dir):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
        items = spark.read.parquet(f"{small_dir}/order_items.parquet")
        plan = plan_of(shop.daily_revenue(orders, items))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # One exchange for orders, one for items (each dedup feeds the join directly) and one for the final aggregate.
    assert "SortMergeJoin" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3

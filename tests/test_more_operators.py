import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tablecraft.functions import casts, udfs
from tablecraft.operators import aggregates, cleaning, joins, quality, windows
from tablecraft.sources import catalog


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(" a ", "null", 1), ("\\N", "  ", None)], "a string, b string, n int")
    assert [tuple(r) for r in cleaning.trim_columns(df).collect()] == [("a", "null", 1), ("\\N", "", None)]
    got = cleaning.normalize_missing(df, sentinels=["null", "\\N"]).collect()
    assert [tuple(r) for r in got] == [(" a ", None, 1), (None, None, None)]
    assert [r.n for r in cleaning.fill_missing(df, {"n": 0}).collect()] == [1, 0]
    assert cleaning.filter_in(df, "n", [2], negate=True, keep_null=True).count() == 2
    assert cleaning.filter_in(df, "n", [2], negate=True).count() == 1
    now = dt.datetime(2024, 1, 2, 0, 0)
    ts = spark.createDataFrame([(now - dt.timedelta(hours=h),) for h in (0, 1, 2, 25)], "t timestamp")
    assert cleaning.filter_recent(ts, "t", now, dt.timedelta(hours=1)).count() == 2
    stamped = cleaning.with_audit_columns(df, now).first()
    assert stamped.created_at == now and stamped.processing_date == now.date()


def test_parse_timestamp(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05.123",), ("",), ("garbage",)], "s string")
    got = [r.t for r in df.select(casts.parse_timestamp("s", "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5, 123000), None, None]


def test_group_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, 5.0), ("b", 3, None)], "k string, id int, v double")
    s = {r.k: tuple(r[1:]) for r in aggregates.group_stats(df, ["k"], "v", "id").collect()}
    assert s == {"a": (5.0, 2.0, 3.67, 2), "b": (None, None, None, 1)}
    d = {r.column_name: tuple(r[1:]) for r in aggregates.describe(df, ["v", "id"]).collect()}
    assert d["v"][0] == 3 and d["v"][3:] == (2.0, 5.0) and d["id"][0] == 4
    cats = spark.createDataFrame([("p", "SERVICE", True), ("p", "SERVICE", False), ("q", "GROUP", True)],
                                 "k string, t string, a boolean")
    piv = {r.k: tuple(r[1:]) for r in aggregates.pivot_counts(cats, ["k"], "t", ["SERVICE", "GROUP"],
                                                              F.col("a")).collect()}
    assert piv == {"p": (1, 2, 0, 0), "q": (0, 0, 1, 1)}
    assert {r.k: r.v for r in aggregates.reduce_by_key(df, ["k"], "v", "max").collect()} == {"a": 5.0, "b": None}
    m = {r.k: tuple(r[1:]) for r in aggregates.mean_by_key(df, ["k"], "v").collect()}
    assert m["a"] == (11.0, 3, 11.0 / 3) and m["b"] == (None, 0, None)


def test_first_last_and_bounds(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 5, "z")], "k string, o int, v string")
    fl = {(r.k, r.first_v, r.last_v) for r in windows.first_last(df, ["k"], "o", "v").collect()}
    assert fl == {("a", "x", "y"), ("b", "z", "z")}
    b = {(r.k, r.min_o, r.max_o) for r in windows.partition_bounds(df, ["k"], "o").collect()}
    assert b == {("a", 1, 2), ("b", 5, 5)}


def test_join_normalized(spark):
    a = spark.createDataFrame([(" 12345678901-23 ",)], "k string")
    b = spark.createDataFrame([("1234567890123", "ok")], "k2 string, v string")
    got = joins.join_normalized(a, b, lambda d: F.regexp_replace(F.trim(d["k"]), "-", ""), lambda d: d["k2"])
    assert [r.v for r in got.collect()] == ["ok"]


def test_quality_splits(spark):
    from tablecraft.plans.shop import ORDERS_SCHEMA
    df = spark.createDataFrame([("1", "d", "2", "s"), ("x", "d", "2", "s"), (None, "d", "2", "s")],
                               "order_id string, order_date string, order_customer_id string, order_status string")
    good, bad = quality.split_castable(df, ORDERS_SCHEMA, ["order_id"])
    assert good.count() == 1 and bad.count() == 2
    from tablecraft.functions.json import text_fields
    # Made-up records, the second deliberately truncated.
    rec = spark.createDataFrame([(1, '{"a":"1"}'), (2, '{"a":'), (3, None)], "id int, t string")
    good, bad = quality.split_corrupt(rec, "t", text_fields(["a"]))
    assert [r.a for r in good.collect()] == ["1"] and sorted(r.id for r in bad.collect()) == [2, 3]


def test_udf_surface(spark):
    plus = udfs.scalar_udf(lambda a, b: a + b, "long", name="plus_udf", spark=spark)
    df = spark.createDataFrame([(1, 2), (3, None)], "a long, b long")
    assert [r.s for r in df.select(plus("a", "b").alias("s")).collect()] == [3, None]
    assert spark.sql("SELECT plus_udf(2, 5) AS s").first().s == 7

    def joined(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"text": p["a"].astype(str) + "-" + p["b"].astype(str)})
    st = udfs.struct_udf(joined, "text string")
    assert df.select(st(F.struct("a", "b")).alias("r")).select("r.*").first().text == "1-2"
    words = udfs.table_udf(lambda s: s.str.split(" "), "string")
    txt = spark.createDataFrame([("big red ball",)], "t string")
    assert [r.w for r in txt.select(F.explode(words("t")).alias("w")).collect()] == ["big", "red", "ball"]

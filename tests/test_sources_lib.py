import datetime as dt
import glob
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import shop
from tablecraft.sources import archives, backups, log, mutations, workbooks

ORDERS = [(1, "2023-01-05 00:00:00.0", 7, "PENDING_PAYMENT"), (2, None, 8, "COMPLETE"),
          (3, "2024-02-01 00:00:00.0", 9, " closed"), (3, "2024-02-01 00:00:00.0", 9, " closed")]


def test_zipped_csv(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    assert archives.read_zipped_csv(spark, str(folder), shop.ORDERS_SCHEMA).count() == 0
    with zipfile.ZipFile(folder / "a.zip", "w") as zf:
        zf.writestr("one.csv", "order_id,order_date,order_customer_id,order_status\n1,2024-01-01,5,\n")
        zf.writestr("two.csv", "order_id,order_date,order_customer_id,order_status\n2,,6,OPEN\n3,x,7,\" q \"\n")
    rows = sorted(map(tuple, archives.read_zipped_csv(spark, str(folder), shop.ORDERS_SCHEMA).collect()))
    assert rows == [(1, "2024-01-01", 5, None), (2, None, 6, "OPEN"), (3, "x", 7, " q ")]


def test_mutations_are_staged_and_repeatable(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.createDataFrame(ORDERS, shop.ORDERS_SCHEMA).write.parquet(path)
    after = mutations.delete_where(spark, path, F.substring("order_date", 1, 10) < "2023-07-01")
    assert sorted(r.order_id for r in after.collect()) == [2, 3, 3]  # the NULL date is kept
    after = mutations.update_where(spark, path, F.col("order_id") == 3, {"order_status": F.lit("CLOSED")})
    assert {r.order_status for r in after.filter("order_id = 3").collect()} == {"CLOSED"}
    changes = spark.createDataFrame([(2, "2024-01-01", 8, "CLOSED"), (4, "2024-01-02", 1, "PENDING")],
                                    shop.ORDERS_SCHEMA)
    once = sorted(map(tuple, mutations.upsert(spark, path, changes, ["order_id"]).collect()), key=str)
    twice = sorted(map(tuple, mutations.upsert(spark, path, changes, ["order_id"]).collect()), key=str)
    assert once == twice and [r[0] for r in once] == [2, 3, 4]


def test_expiry_boundaries(spark):
    as_of = dt.date(2025, 1, 10)
    days = [as_of - dt.timedelta(days=d) for d in (7, 8, 14, 15)]
    df = spark.createDataFrame([(d,) for d in days] + [(days[0],)], "dt date")
    got = {r.dt: (r.rows, r.status) for r in backups.expiry_report(df, "dt", as_of).collect()}
    assert got == {days[0]: (2, "kept"), days[1]: (1, "expired"), days[2]: (1, "expired"), days[3]: (1, "kept")}


def test_log_replay(spark):
    base = dt.datetime(2024, 6, 1)
    rows = [("t", 0, o, base + dt.timedelta(hours=h), None, str(o)) for o, h in [(0, -2), (1, 1), (2, -1), (5, 3)]]
    rows += [("t", 1, 0, base - dt.timedelta(days=1), "k", "x"), ("u", 0, 7, base, None, None)]
    lg = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, "
                                     "value string")
    assert log.parse_offsets("t:0:2, u:0:100") == [("t", 0, 2), ("u", 0, 100)]
    got = sorted((r.topic, r.partition, r.offset) for r in log.replay_from_offsets(spark, lg, "t:0:2,u:0:100").collect())
    assert got == [("t", 0, 2), ("t", 0, 5)]
    got = sorted((r.topic, r.offset) for r in log.replay_from_timestamp(lg, "2024-06-01T00:00:00Z").collect())
    assert got == [("t", 1), ("t", 2), ("t", 5), ("u", 7)]


def _xlsx(path, rows):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = sorted({v for r in rows for v in r if v})
    cells = "".join(
        f'<row r="{i + 1}">' + "".join(f'<c r="{chr(65 + j)}{i + 1}" t="s"><v>{strings.index(v)}</v></c>'
                                       for j, v in enumerate(r) if v) + "</row>" for i, r in enumerate(rows))
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="other" sheetId="2" '
                                       f'r:id="rId2"/><sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{cells}</sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData></sheetData></worksheet>")


def test_workbook_banners_and_headers_are_dropped(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    rows = [["Title"], ["a", "b"], ["1", "x"], ["2", None], ["Title"], ["a", "b"], [None, "y"]]
    _xlsx(folder / "one.xlsx", rows)
    got = sorted(map(tuple, workbooks.read_workbooks(spark, str(folder), "data", ["a", "b"], ["Title"]).collect()),
                 key=str)
    assert got == sorted([("1", "x"), ("2", None), (None, "y")], key=str)


def test_money_and_date_helpers(spark):
    from tablecraft.functions import casts, money
    df = spark.createDataFrame([(10.0, "0410C", 3.004, dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                               "a double, code string, b double, s date, e date")
    r = df.select(money.signed_amount("a", "code", ["0410C", "0410P"]).alias("signed"),
                  money.numeric_difference("a", "b", 2).alias("diff"),
                  casts.days_between("e", "s").alias("d"), casts.days_between("e", "s", inclusive=True).alias("di"),
                  money.rounded_decimal("b", 2).alias("r")).first()
    assert (r.signed, r.diff, r.d, r.di, str(r.r)) == (-10.0, 7.0, 30, 31, "3.00")


def test_command_line_runner(spark, mid_dir, tmp_path):
    from tablecraft import run
    out = str(tmp_path / "counts")
    run.main(["shop.order_status_counts", mid_dir, out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        run.resolve("shop.no_such_job")


def test_kafka_options():
    import json
    opts = log.kafka_offset_options("web:0:10,web:5:7,app:2:5", "broker:9092")
    assert json.loads(opts["assign"]) == {"web": [0, 5], "app": [2]}
    assert json.loads(opts["startingOffsets"]) == {"web": {"0": 10, "5": 7}, "app": {"2": 5}}
    t = log.kafka_time_options(["web", "app"], dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), "broker:9092")
    assert t["startingTimestamp"] == "1717200000000" and t["startingOffsetsByTimestampStrategy"] == "latest"


def test_a_day_is_archived_in_one_file_whatever_the_number_of_tasks(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id", "1704067200 + id % 3 * 86400 AS at").repartition(12)
    backups.archive_by_day(rows, str(tmp_path / "days"), "at")
    assert spark.read.parquet(str(tmp_path / "days")).groupBy("dt").count().collect() and len(
        list((tmp_path / "days").glob("dt=*/*.parquet"))) == 3

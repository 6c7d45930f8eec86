"""Reports over the query log, providers, customers and accounts. All rows are made up for the tests."""

import datetime as dt
import uuid

import pandas as pd
import pytest

from tablecraft.functions import npi, table_references
from tablecraft.operators.graph import connected_components
from tablecraft.plans import customers
from tablecraft.sources import lines


def test_table_references_in_sql(spark):
    table_references.register(spark)
    spark.createDataFrame([(1, "select * FROM a.B join\n c on xfrom d"), (2, None), (3, "select 1"), (4, "from x, (select 1 From x)")],
                          "id int, t string").createOrReplaceTempView("logged")
    rows = spark.sql("SELECT id, table_name FROM logged, LATERAL table_references(t)").collect()
    assert sorted(map(tuple, rows)) == [(1, "a.b"), (1, "c"), (4, "x"), (4, "x")]


def test_identifier_checks_in_sql(spark):
    npi.register(spark)
    numbers = ["1234567893", "1234567890", "123", "12345678901", "", None, " 1234567893 ", "123456789x", "１２３４５６７８９３"]
    found = npi.check_records(pd.DataFrame({"npi": numbers}))
    assert list(found.npi_status) == ["valid", "bad_check_digit", "malformed", "malformed", "missing", "missing", "valid",
                                      "malformed", "malformed"]
    row = spark.sql("SELECT npi_check_digit('123456789') AS a, npi_check_digit(NULL) AS b, "
                    "check_npi(named_struct('npi', '1234567890')) AS c").first()
    assert (row.a, row.b, tuple(row.c)) == (3, None, ("bad_check_digit", 3))


def test_components_of_records_and_loops(spark):
    end = "struct<state: string, id: string>"
    links = [(("A", "1"), ("A", "2")), (("A", "3"), ("A", "2")), (("B", "2"), ("B", "9")), (("B", "5"), ("B", "5")), (None, ("C", "1"))]
    found = connected_components(spark.createDataFrame(links, f"a {end}, b {end}"), keep_lone=True).collect()
    assert {tuple(r.id): tuple(r.component_id) for r in found} == {
        ("A", "1"): ("A", "1"), ("A", "2"): ("A", "1"), ("A", "3"): ("A", "1"), ("B", "2"): ("B", "2"), ("B", "9"): ("B", "2"),
        ("B", "5"): ("B", "5")}


FIELDS = [lines.Field("n", "int"), lines.Field("at", "timestamp", optional=True, time_format="yyyy-MM-dd"),
          lines.Field("note", "string", optional=True)]


def test_lines_that_do_not_fit_are_kept_with_their_reason(spark, tmp_path):
    texts_read = [" 1 ,2024-02-29, x ", "2,,", "3,2024-02-30,", "x,bad,", "4,", "", "5,,a,b"]
    (tmp_path / "in.txt").write_text("\n".join(texts_read))
    table, rejects = (f"t_{uuid.uuid4().hex}" for _ in range(2))
    found = lines.import_lines(spark, str(tmp_path / "in.txt"), FIELDS, table, rejects).collect()
    assert [r.line for r in found] == texts_read
    assert [r.reason for r in found] == [None, None, "at", "n", "fields", "fields", "fields"]
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, dt.datetime(2024, 2, 29), "x"), (2, None, None)]
    assert spark.table(table).dtypes == [("n", "int"), ("at", "timestamp"), ("note", "string")]
    assert spark.table(rejects).count() == 5


def test_a_number_that_its_type_cannot_hold_stops_the_import(spark, tmp_path):
    (tmp_path / "in.txt").write_text("99999999999,,")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|CAST_OVERFLOW"):
        lines.import_lines(spark, str(tmp_path / "in.txt"), FIELDS, f"t_{uuid.uuid4().hex}", f"r_{uuid.uuid4().hex}")

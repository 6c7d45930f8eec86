import datetime as dt

import pytest

from tablecraft.plans import clicks
from tests.oracle import assert_matches_sql

CASES = [
    (clicks.run_top_products, clicks.TOP_PRODUCTS_SQL),
    (clicks.run_user_action_counts, clicks.USER_ACTION_COUNTS_SQL),
    (clicks.run_click_sessions, clicks.CLICK_SESSIONS_SQL),
    (clicks.run_visitor_product_interest, clicks.VISITOR_PRODUCT_INTEREST_SQL),
    (clicks.run_replay_from_offsets, clicks.REPLAY_FROM_OFFSETS_SQL),
    (clicks.run_replay_from_timestamp, clicks.REPLAY_FROM_TIMESTAMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_click_queries_match_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def _log(spark, values):
    base = dt.datetime(2024, 1, 1)
    rows = [("t", 0, i, base + dt.timedelta(seconds=i), "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key string, value string")


def test_sessions_split_strictly_after_gap_across_days(spark):
    def ev(ts):
        return '{"user":"u","product":"1","action":"Click","ts":"%s"}' % ts
    # Made-up events; the last few are deliberately broken.
    values = [ev("2024-01-01T23:50:00Z"), ev("2024-01-02T00:20:00Z"),  # exactly 1800 s: same session
              ev("2024-01-02T00:50:01Z"),  # 1801 s: new session
              ev("2024-01-02T00:50:01Z"),  # tie
              '{"user":"u","product":"1","act', None, '[1]', ev("not a time")]
    got = sorted(tuple(r) for r in clicks.click_sessions(_log(spark, values)).collect())
    assert [(r[1], r[4]) for r in got] == [(1, 2), (2, 2)]
    assert got[0][2] == dt.datetime(2024, 1, 1, 23, 50)


def test_truncated_and_non_object_values_do_not_parse(spark):
    # Made-up click values, some deliberately truncated or not objects.
    values = ['{"user":"u","product":null,"action":"BROWSE","ts":"2024-01-01T00:00:00Z","extra":"x"}',
              '{"user":"u","pro', '"text"', '[{"user":"u"}]', None]
    rows = clicks.parse_clicks(_log(spark, values)).orderBy("offset").collect()
    assert [r.parsed for r in rows] == [True, False, False, False, False]
    assert rows[0].action == "browse" and rows[0].product is None


def test_conditions_on_clicks_do_not_parse_the_text_again(spark):
    counts = clicks.product_action_counts(clicks.parse_clicks(_log(spark, ["{}"])))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField") == 1 and plan.count("from_json(ArrayType") == 1

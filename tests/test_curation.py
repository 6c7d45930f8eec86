import pytest

from tablecraft.plans import curation, securities
from tests.oracle import assert_matches_sql

CASES = [(curation.run_curate_order_lines, curation.CURATE_SQL),
         (curation.run_entity_pairs, curation.ENTITY_PAIRS_SQL),
         (securities.run_curate_security_master, securities.CURATE_SECURITIES_SQL),
         (securities.run_card_accounts, securities.CARD_ACCOUNTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_curation_queries_match_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_pairs_keep_column_order_for_equal_values(spark):
    from tablecraft.operators.pairs import typed_pairs
    df = spark.createDataFrame([("2", "1", "2", 5), ("2", "1", "2", 3), ("1", None, "1", 4)],
                               "a string, b string, c string, t int")
    got = {tuple(r[:4]): tuple(r[4:]) for r in typed_pairs(df, [("a", "A"), ("b", "B"), ("c", "C")], "t").collect()}
    assert got[("1", "B", "2", "A")] == (3, 5, 2)
    assert got[("2", "A", "2", "C")] == (3, 5, 2)
    assert got[("1", "A", "1", "C")] == (4, 4, 1)
    assert len(got) == 4

import pytest

from tablecraft.plans import claims, providers


def test_claim_line_history_lists_every_version_in_order(spark, mid_dir, odd_dir):
    from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
    sql = """
    SELECT claim_id, line_seq, max(updated_at) AS updated_at,
           list((updated_at, place_of_service, proc_code1) ORDER BY updated_at) AS versions
    FROM claim_lines GROUP BY claim_id, line_seq
    """
    for folder in (mid_dir, odd_dir):
        got = claims.run_claim_line_history(spark, folder)
        assert got.schema.simpleString() == ("struct<claim_id:bigint,line_seq:int,updated_at:timestamp,versions:"
                                             "array<struct<updated_at:timestamp,place_of_service:string,"
                                             "proc_code1:string>>>")
        rows = [(r.claim_id, r.line_seq, r.updated_at, [tuple(v) for v in r.versions]) for r in got.collect()]
        expected = [(a, b, c, [tuple(v.values()) if isinstance(v, dict) else tuple(v) for v in d])
                    for a, b, c, d in duckdb_rows(folder, sql)]
        assert_same_rows(rows, expected)


def test_cleaned_providers_replace_the_earlier_table(spark, small_dir, tmp_path):
    for _ in range(2):
        saved = providers.run_clean_providers(spark, small_dir, str(tmp_path / "providers"))
        assert saved.count() == spark.read.parquet(f"{small_dir}/providers.parquet").count()

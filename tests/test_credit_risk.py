import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablecraft.plans import credit_risk

CUT_OFF = dt.date(2024, 9, 1)


def _scores(df):
    return {(r.consno, r.serial_num): r.risk for r in df.collect()}


def test_accounts_charged_off_later_score_higher(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.1", str(tmp_path / "model")
    scores = _scores(credit_risk.run_charge_off_risk(spark, folder, CUT_OFF, path))
    snapshots = spark.read.parquet(f"{folder}/account_snapshots.parquet")
    later = snapshots.where(F.col("archive_date").between("2024-10-01", "2024-12-01")).collect()
    outcome = {}
    for r in later:
        key = (r.consno, r.serial_num)
        outcome[key] = outcome.get(key, False) or r.mop in ("7", "8", "9")
    bad = [s for k, s in scores.items() if outcome.get(k) is True]
    good = [s for k, s in scores.items() if outcome.get(k) is False]
    assert len(bad) + len(good) >= 1000
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    observed = len(bad) / (len(bad) + len(good))
    assert wins >= 0.6 and observed / 2 < (sum(bad) + sum(good)) / (len(bad) + len(good)) < observed * 2
    # The saved model scores other months too.
    assert credit_risk.score_risk(snapshots, PipelineModel.load(path), dt.date(2024, 12, 1)).count() > 0


def test_later_rows_and_copies_change_nothing(spark, mid_dir):
    snapshots = spark.read.parquet(f"{mid_dir}/account_snapshots.parquet")
    known = snapshots.where(F.col("archive_date") <= F.lit(CUT_OFF))
    changed = known.unionByName(snapshots.exceptAll(known).withColumn("mop", F.lit("9"))).unionByName(known.limit(50))

    def scores(s):
        return _scores(credit_risk.score_risk(s, credit_risk.fit_risk(s, CUT_OFF), CUT_OFF))

    found = scores(snapshots)
    assert found == scores(changed)
    due = {(r.consno, r.serial_num) for r in known.where(F.col("archive_date") == F.lit(CUT_OFF)).collect()
           if r.mop not in ("7", "8", "9")}
    assert set(found) == due


def test_few_accounts(spark, mid_dir):
    snapshots = spark.read.parquet(f"{mid_dir}/account_snapshots.parquet")
    none = snapshots.limit(0)
    model = credit_risk.fit_risk(none, CUT_OFF)
    assert credit_risk.score_risk(none, model, CUT_OFF).count() == 0
    one = spark.createDataFrame([(1, 1, CUT_OFF, None, None, None)],
                                "consno bigint, serial_num int, archive_date date, mop string, acct_type string, balance double")
    assert _scores(credit_risk.score_risk(one, model, CUT_OFF)) == {(1, 1): pytest.approx(1 / 11, rel=1e-3)}


def test_features_by_hand(spark):
    rows = [(1, 1, dt.date(2024, m, 1), mop, "R", 5.0) for m, mop in [(1, "1"), (2, "3"), (3, "8"), (4, "2"), (8, None)]]
    s = spark.createDataFrame(rows, "consno bigint, serial_num int, archive_date date, mop string, acct_type string, balance double")
    found = {r.archive_date.month: r for r in credit_risk.describe_snapshots(s).collect()}
    assert {m: r.charged_off for m, r in found.items()} == {1: 1, 2: 1, 4: None, 8: None}
    assert (found[4].late_in_6, found[4].worst_in_3, found[4].bad_in_12, found[4].bad_before, found[4].code_2) == (3, 8, 1, 1, 1)
    assert (found[8].late_in_6, found[8].worst_in_3, found[8].code_unknown, found[8].seen_in_12) == (2, 0, 1, 5)

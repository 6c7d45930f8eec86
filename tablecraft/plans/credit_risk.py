"""The risk that a credit account in good standing is charged off within the next months, learned from all accounts.

A snapshot is described by a few small whole numbers about its account's last months. Snapshots with the same
description are counted together before the model is fitted, so fitting takes the same time however many accounts there
are, and in a fixed order, so the same input gives the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablecraft.functions.rules import indicator
from tablecraft.plans.accounts import ACCOUNT_KEY, BAD_MOP, unique_snapshots
from tablecraft.session import work_path
from tablecraft.sources.tables import load

#: Months ahead in which a charge-off counts.
HORIZON = 3
ACCOUNT_TYPES = ["R", "I", "M", "O", "C"]
PAYMENT_CODES = ["2", "3", "4", "5", "6"]
FEATURES = ["code_unknown", *[f"code_{c}" for c in PAYMENT_CODES], *[f"type_{t}" for t in ACCOUNT_TYPES], "owes_nothing",
            "late_in_6", "worst_in_3", "bad_in_12", "bad_before", "seen_in_12"]


def describe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot in good standing (an unknown payment code is good) with its ``FEATURES`` and ``charged_off``: 1 if
    the account is charged off in one of the next ``HORIZON`` months, NULL if it has no snapshot in them.

    Windows are per account, which has one snapshot a month.
    """
    month = F.year("archive_date") * 12 + F.month("archive_date")
    bad = indicator(F.col("mop").isin(BAD_MOP))
    s = unique_snapshots(snapshots).withColumns({"_month": month, "_bad": bad, "_late": indicator(F.col("mop") > "1")})
    by_month = Window.partitionBy(*ACCOUNT_KEY).orderBy("_month")
    last = lambda n: by_month.rangeBetween(1 - n, 0)
    described = s.select(
        *ACCOUNT_KEY, "archive_date", "_bad",
        indicator(F.col("mop").isNull()).alias("code_unknown"),
        *[indicator(F.col("mop") == c).alias(f"code_{c}") for c in PAYMENT_CODES],
        *[indicator(F.col("acct_type") == t).alias(f"type_{t}") for t in ACCOUNT_TYPES],
        indicator(F.coalesce("balance", F.lit(0)) == 0).alias("owes_nothing"),
        F.sum("_late").over(last(6)).alias("late_in_6"),
        F.coalesce(F.max(F.col("mop").try_cast("int")).over(last(3)), F.lit(0)).alias("worst_in_3"),
        F.sum("_bad").over(last(12)).alias("bad_in_12"),
        F.max("_bad").over(by_month.rangeBetween(Window.unboundedPreceding, 0)).alias("bad_before"),
        F.count("*").over(last(12)).alias("seen_in_12"),
        F.max("_bad").over(by_month.rangeBetween(1, HORIZON)).alias("charged_off"))
    return described.where(F.col("_bad") == 0).drop("_bad")


def fit_risk(snapshots: DataFrame, cut_off: dt.date) -> PipelineModel:
    """A model fitted to the snapshots up to ``cut_off``; it takes only those whose next ``HORIZON`` months are known.

    One charge-off among eleven snapshots is assumed beforehand, so that the fit also works, and gives about this
    risk, where there are no snapshots or none was charged off.
    """
    known = describe_snapshots(snapshots.where(F.col("archive_date") <= F.lit(cut_off))).where(
        F.col("charged_off").isNotNull() & (F.col("archive_date") <= F.add_months(F.lit(cut_off), -HORIZON)))
    counted = known.groupBy(*FEATURES, F.col("charged_off").cast("double")).agg(F.count("*").cast("double").alias("weight"))
    assumed = snapshots.sparkSession.range(2).select(
        *[F.lit(0).alias(f) for f in FEATURES], F.col("id").cast("double").alias("charged_off"),
        F.when(F.col("id") == 1, 0.1).otherwise(1.0).alias("weight"))
    # One row per description, so that this partition is bounded by the values the features can take.
    rows = counted.unionByName(assumed).repartition(1).sortWithinPartitions(*FEATURES, "charged_off", "weight")
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="charged_off", weightCol="weight", regParam=0.001),
    ]).fit(rows)


def score_risk(snapshots: DataFrame, model: PipelineModel, cut_off: dt.date) -> DataFrame:
    """``risk`` of every account with a snapshot in good standing at ``cut_off``, from what was known then."""
    now = describe_snapshots(snapshots.where(F.col("archive_date") <= F.lit(cut_off))).where(
        F.col("archive_date") == F.lit(cut_off))
    return model.transform(now).select(*ACCOUNT_KEY, vector_to_array("probability")[1].alias("risk"))


def run_charge_off_risk(spark: SparkSession, data_dir: str, cut_off: dt.date = dt.date(2024, 9, 1),
                        model_path: str | None = None) -> DataFrame:
    """Fit the model, save it to ``model_path`` (a new path unless given) and score with the saved model."""
    snapshots = load(spark, data_dir, "account_snapshots")
    path = model_path or work_path(spark, "charge-off-model")
    fit_risk(snapshots, cut_off).save(path)
    return score_risk(snapshots, PipelineModel.load(path), cut_off)

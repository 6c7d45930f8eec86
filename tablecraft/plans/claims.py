"""Health-claim lines: latest versions, version histories and model features per claim.

Each correction of a line is a new row with a later ``updated_at``; the latest version of a line is the row with
the greatest ``updated_at`` of its (claim_id, line_seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators import windows
from tablecraft.operators.aggregates import distinct_size, null_unless_any
from tablecraft.sources.tables import load

LINE_KEY = ["claim_id", "line_seq"]
LATEST_COLUMNS = ["claim_id", "line_seq", "updated_at", "service_date", "place_of_service", "code_version",
                  "proc_code1", "proc_code2"]
# Procedure codes counted "in range" are five digits between these bounds.
PROC_RANGE = (10001, 69990)
OFFICE_PLACE = "11"
HOSPITAL_PLACE = "21"


def latest_lines(lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Latest version of each line; ``cols`` limits the columns carried through the fold (and read)."""
    if cols:
        lines = lines.select(*dict.fromkeys([*LINE_KEY, "updated_at", *cols]))
    return windows.latest_per_key(lines, LINE_KEY, "updated_at")


def claim_features(lines: DataFrame) -> DataFrame:
    """One row of features per claim from its latest line versions, in a single aggregate.

    A feature with no qualifying rows is NULL rather than 0 where the feature is defined over a subset. Distinct
    counts are sizes of small per-claim sets, so the aggregate does not copy each line once per distinct count.
    """
    # One exchange by claim serves both the latest-version fold (per claim and line) and the per-claim aggregate.
    needed = ["code_version", *[f"dx{v}_{i}" for v in (9, 10) for i in range(1, 5)], "proc_code1", "proc_code2",
              "physician_id", "place_of_service", "service_date"]
    latest = latest_lines(lines.select(*LINE_KEY, "updated_at", *needed).repartition("claim_id"), needed)
    v9 = F.col("code_version") == "9"
    slots = [F.when(v9, F.col(f"dx9_{i}")).otherwise(F.col(f"dx10_{i}")) for i in range(1, 5)]

    def in_range(c):
        code = F.col(c)
        return code.rlike(r"^[0-9]{5}$") & code.try_cast("int").between(*PROC_RANGE)
    both_in = F.coalesce(in_range("proc_code1") & in_range("proc_code2"), F.lit(False))
    office = F.coalesce(F.col("place_of_service") == OFFICE_PLACE, F.lit(False))
    dx_tuples = distinct_size(*slots)
    return latest.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("lines"),
        dx_tuples.alias("dx_tuples"),
        (dx_tuples > 1).alias("comorbid"),
        distinct_size("proc_code1", "proc_code2").alias("proc_pairs"),
        null_unless_any(both_in, distinct_size("proc_code1", "proc_code2", where=both_in)).alias(
            "proc_pairs_in_range"),
        F.count("physician_id").alias("physicians"),
        distinct_size("place_of_service").alias("places"),
        F.max("line_seq").alias("max_seq"),
        distinct_size("service_date").alias("service_days"),
        null_unless_any(office, distinct_size("service_date", where=office)).alias("office_days"))


def line_history(lines: DataFrame) -> DataFrame:
    """Each line's latest ``updated_at`` and its whole version history, oldest first, in one aggregate.

    The list is as long as the line's number of corrections; it is built from all versions, not just the latest.
    """
    version = F.struct("updated_at", "place_of_service", "proc_code1")
    return lines.groupBy(*LINE_KEY).agg(F.max("updated_at").alias("updated_at"),
                                        F.array_sort(F.collect_list(version)).alias("versions"))


def hospital_readmissions(lines: DataFrame, within_days: int = 30) -> DataFrame:
    """Hospital stays of each member, and whether the next stay followed within ``within_days`` days.

    A stay is a claim whose latest line versions include hospital lines; it lasts from their first to their last
    service date. Stays follow each other in order of admission; ``days_to_next`` is negative when they overlap.
    """
    hospital = latest_lines(lines, ["member_id", "service_date", "place_of_service"]).where(
        F.col("place_of_service") == HOSPITAL_PLACE)
    stays = hospital.groupBy("member_id", "claim_id").agg(F.min("service_date").alias("admitted"),
                                                          F.max("service_date").alias("discharged"))
    # A member's stays, not their lines: few rows for any one person.
    order = Window.partitionBy("member_id").orderBy("admitted", "claim_id")
    to_next = F.datediff(F.lead("admitted").over(order), F.col("discharged"))
    return stays.select(
        "member_id", "claim_id", "admitted", "discharged",
        (F.datediff("discharged", "admitted") + 1).alias("stay_days"), F.lead("claim_id").over(order).alias("next_claim_id"),
        to_next.alias("days_to_next")).withColumn(
        "readmitted", F.coalesce(F.col("days_to_next").between(0, within_days), F.lit(False)))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write the table (replacing earlier output) and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_latest_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_lines(load(spark, data_dir, "claim_lines"), LATEST_COLUMNS).select(*LATEST_COLUMNS)


def run_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablecraft.session import work_path
    return save_table(claim_features(load(spark, data_dir, "claim_lines")), work_path(spark, "claim-features"))


def run_claim_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_history(load(spark, data_dir, "claim_lines"))


def run_hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_readmissions(load(spark, data_dir, "claim_lines"))


LATEST_SQL = """
SELECT claim_id, line_seq, updated_at, service_date, place_of_service, code_version, proc_code1, proc_code2
FROM claim_lines QUALIFY row_number() OVER (PARTITION BY claim_id, line_seq ORDER BY updated_at DESC) = 1
"""

CLAIM_FEATURES_SQL = """
WITH l AS (SELECT * FROM claim_lines
           QUALIFY row_number() OVER (PARTITION BY claim_id, line_seq ORDER BY updated_at DESC) = 1),
s AS (SELECT *,
        CASE WHEN code_version = '9' THEN dx9_1 ELSE dx10_1 END AS s1,
        CASE WHEN code_version = '9' THEN dx9_2 ELSE dx10_2 END AS s2,
        CASE WHEN code_version = '9' THEN dx9_3 ELSE dx10_3 END AS s3,
        CASE WHEN code_version = '9' THEN dx9_4 ELSE dx10_4 END AS s4,
        coalesce(regexp_full_match(proc_code1, '[0-9]{5}') AND TRY_CAST(proc_code1 AS INT) BETWEEN 10001 AND 69990
             AND regexp_full_match(proc_code2, '[0-9]{5}') AND TRY_CAST(proc_code2 AS INT) BETWEEN 10001 AND 69990,
             false) AS inr
      FROM l)
SELECT claim_id, count(*) AS lines,
  count(DISTINCT CASE WHEN s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL
                      THEN [s1, s2, s3, s4] END) AS dx_tuples,
  count(DISTINCT CASE WHEN s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL
                      THEN [s1, s2, s3, s4] END) > 1 AS comorbid,
  count(DISTINCT CASE WHEN proc_code1 IS NOT NULL AND proc_code2 IS NOT NULL THEN [proc_code1, proc_code2] END)
    AS proc_pairs,
  CASE WHEN bool_or(inr) THEN count(DISTINCT CASE WHEN inr THEN [proc_code1, proc_code2] END) END
    AS proc_pairs_in_range,
  count(physician_id) AS physicians, count(DISTINCT place_of_service) AS places, max(line_seq) AS max_seq,
  count(DISTINCT service_date) AS service_days,
  CASE WHEN bool_or(coalesce(place_of_service = '11', false))
       THEN count(DISTINCT CASE WHEN place_of_service = '11' THEN service_date END) END AS office_days
FROM s GROUP BY claim_id
"""

READMISSIONS_SQL = """
WITH latest AS (SELECT * FROM claim_lines
                QUALIFY row_number() OVER (PARTITION BY claim_id, line_seq ORDER BY updated_at DESC) = 1),
stays AS (SELECT member_id, claim_id, min(service_date) AS admitted, max(service_date) AS discharged
          FROM latest WHERE place_of_service = '21' GROUP BY ALL),
ordered AS (SELECT *, lead(claim_id) OVER w AS next_claim_id, date_diff('day', discharged, lead(admitted) OVER w) AS gap
            FROM stays WINDOW w AS (PARTITION BY member_id ORDER BY admitted, claim_id))
SELECT member_id, claim_id, admitted, discharged, date_diff('day', admitted, discharged) + 1, next_claim_id, gap,
       coalesce(gap BETWEEN 0 AND 30, false)
FROM ordered
"""

"""Indoor air sensors: local-time rollups, reference checks and reading profiles.

Readings carry epoch seconds in UTC. A device's local time adds its daylight offset when the reading falls in the
inclusive daylight range of its UTC year (from the calendar table) and its standard offset otherwise; offsets are
hours with fractions kept. Means are computed in decimals and rounded half away from zero to two places. Daily and
monthly means are count-weighted means of the rounded means of the level below, as the rollup has always reported
them, which can differ slightly from the mean of the raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.casts import epoch_text
from tablecraft.functions.money import exact_mean
from tablecraft.functions.rules import first_match, indicator
from tablecraft.operators import aggregates, joins, reshape, windows
from tablecraft.sources.tables import load

MEASURES = ["ultrafine", "pm2_5", "aqi"]
ALL_MEASURES = ["temperature", "humidity", "ultrafine", "pm2_5", "aqi"]
READING_COLUMNS = ["device_id", "reading_uts", "temperature", "humidity", "ultrafine", "pm2_5", "aqi", "created_uts"]
HOURLY_COLUMNS = ["device_id", "local_date", "local_hour", *[f"avg_{m}" for m in MEASURES], "record_count"]
LEVEL_SCHEMA_HOURLY = ("device_id bigint, local_date string, local_hour string, "
                       + ", ".join(f"avg_{m} double" for m in MEASURES) + ", record_count bigint")
#: A task holds its readings in several hash tables, about 1 KB for each reading in all.
READINGS_PER_TASK = 250_000


def utc_year(uts: str | Column) -> Column:
    c = F.col(uts) if isinstance(uts, str) else uts
    return F.year(F.timestamp_seconds(c))


def task_count(rows: DataFrame) -> int:
    """Tasks to share ``rows`` out to, so that the memory of each doesn't grow with their number."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // READINGS_PER_TASK))


def localize(readings: DataFrame, devices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct readings of active devices whose UTC year has a calendar row, with local time keys.

    Repeated deliveries are removed in the same exchange that groups rows by device and local hour, so the
    hourly aggregate that follows needs no second shuffle. Its number of partitions follows the number of readings, so
    that a task's memory doesn't grow with them.
    """
    active = devices.filter(F.col("active_flag") == 1).select("device_id", "gmt_offset", "dst_offset")
    cal = F.broadcast(calendar.select("year", "dst_start_uts", "dst_end_uts"))  # fixed size: one row per year
    r = readings.withColumn("year", utc_year("reading_uts"))
    joined = joins.lookup(r, active, "device_id", "inner").join(cal, "year")
    in_dst = F.col("reading_uts").between(F.col("dst_start_uts"), F.col("dst_end_uts"))
    offset = F.when(in_dst, F.col("dst_offset")).otherwise(F.col("gmt_offset"))
    local = F.col("reading_uts") + F.round(F.lit(3600.0) * offset).cast("bigint")
    keyed = (joined.withColumn("_offset", offset).filter(F.col("_offset").isNotNull())
             .withColumn("_local", local)
             .select(*READING_COLUMNS, epoch_text("_local", "yyyyMMddHH").alias("local_hour"),
                     epoch_text("_local", "yyyyMMdd").alias("local_date")))
    return keyed.repartition(task_count(readings), "device_id", "local_hour").distinct()


def hourly_means(localized: DataFrame) -> DataFrame:
    return localized.groupBy("device_id", "local_date", "local_hour").agg(
        *[exact_mean(m).alias(f"avg_{m}") for m in MEASURES], F.count(F.lit(1)).alias("record_count"))


def daily_means(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy("device_id", "local_date")
            .agg(*[aggregates.weighted_mean(f"avg_{m}", "record_count").alias(f"avg_{m}") for m in MEASURES],
                 F.sum("record_count").alias("record_count"))
            .select("device_id", "local_date", F.substring("local_date", 1, 6).alias("month"),
                    *[f"avg_{m}" for m in MEASURES], "record_count"))


def monthly_means(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("device_id", "month")
            .agg(*[aggregates.weighted_mean(f"avg_{m}", "record_count").alias(f"avg_{m}") for m in MEASURES],
                 F.sum("record_count").alias("record_count"))
            .select("device_id", "month", F.substring("month", 1, 4).alias("year"),
                    *[f"avg_{m}" for m in MEASURES], "record_count"))


def run_bounds(runs: DataFrame) -> DataFrame:
    """One row: ``run_start`` (start of the run with status Running) and ``mark`` (greatest start of a Processed
    run before it, or 0)."""
    current = runs.filter(F.col("status") == "Running").agg(F.max("process_start_uts").alias("run_start"))
    done = runs.filter(F.col("status") == "Processed").select(F.col("process_start_uts").alias("_s"))
    return (current.crossJoin(done).filter(F.col("_s") < F.col("run_start"))
            .groupBy("run_start").agg(F.max("_s").alias("mark"))
            .join(current, "run_start", "right")
            .select("run_start", F.coalesce("mark", F.lit(0)).cast("bigint").alias("mark")))


def incremental_hours(readings: DataFrame, devices: DataFrame, calendar: DataFrame, run_start: int,
                      mark: int) -> DataFrame:
    """Hourly means, over every reading that arrived by ``run_start``, of the device hours touched by readings
    that arrived after ``mark``. Late readings restate the hours they fall in."""
    known = localize(readings.filter(F.col("created_uts") <= run_start), devices, calendar)
    touched = known.filter(F.col("created_uts") > mark).select("device_id", "local_hour").distinct()
    return hourly_means(known.join(touched, ["device_id", "local_hour"], "left_semi")).select(*HOURLY_COLUMNS)


def serving_rows(hourly: DataFrame, daily: DataFrame, monthly: DataFrame, as_of: int) -> DataFrame:
    """Rows published to the serving store: the last day of hours, 30 days of days and 365 days of months."""
    def pick(df: DataFrame, grain: str, period: str, since: Column, folder: str, width: int) -> DataFrame:
        # The period filter implies one on the level's partition column (a prefix of the period), which lets a
        # stored level skip whole folders.
        return df.filter((F.col(period) >= since) & (F.col(folder) >= F.substring(since, 1, width))).select(
            F.lit(grain).alias("grain"), "device_id", F.col(period).alias("period"),
            *[f"avg_{m}" for m in MEASURES], "record_count")
    return (pick(hourly, "hour", "local_hour", epoch_text(F.lit(as_of - 86400), "yyyyMMddHH"), "local_date", 8)
            .unionByName(pick(daily, "day", "local_date", epoch_text(F.lit(as_of - 30 * 86400), "yyyyMMdd"),
                              "month", 6))
            .unionByName(pick(monthly, "month", "month", epoch_text(F.lit(as_of - 365 * 86400), "yyyyMM"),
                              "year", 4)))


def reference_rejects(readings: DataFrame, devices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every reading with ``reason``: NULL when it passes, else the first failed check."""
    dev = devices.select("device_id", F.lit(True).alias("_known"), F.col("active_flag").alias("_active"))
    years = F.broadcast(calendar.select("year", F.lit(True).alias("_year_known")))
    r = readings.withColumn("year", utc_year("reading_uts"))
    j = joins.lookup(r, dev, "device_id", "left").join(years, "year", "left")
    reason = first_match([(F.col("_known").isNull(), "unknown_device"),
                          (~F.coalesce(F.col("_active") == 1, F.lit(False)), "inactive_device"),
                          (F.col("_year_known").isNull(), "no_calendar_year")])
    return j.select(*READING_COLUMNS, reason.alias("reason"))


def split_by_reference(readings: DataFrame, devices: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Write passing readings and rejects (with their reason) in one pass into separate folders
    ``outcome=passed`` and ``outcome=rejected`` under ``path``; return the rejects as written."""
    checked = reference_rejects(readings, devices, calendar)
    outcome = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("rejected"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return (readings.sparkSession.read.schema(checked.schema).parquet(f"{path}/outcome=rejected")
            .select("device_id", "reading_uts", "created_uts", "reason"))


def pm25_profile(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device_id").agg(*aggregates.profile(readings, "pm2_5"))


def bounds_profile(readings: DataFrame) -> DataFrame:
    return aggregates.column_bounds(readings, ALL_MEASURES)


def peak_pm25(readings: DataFrame) -> DataFrame:
    return aggregates.rows_at_max(readings, ["device_id"], "pm2_5").select(*READING_COLUMNS)


def neighbours(readings: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Previous and next measurement time per device over distinct readings."""
    n = windows.neighbour_values(readings, ["device_id"], "reading_uts",
                                 F.floor(F.col("reading_uts") / bucket_seconds), "prev_reading_uts",
                                 "next_reading_uts", distinct=True)
    return n.select("device_id", "reading_uts", "prev_reading_uts", "next_reading_uts",
                    (F.col("reading_uts") - F.col("prev_reading_uts")).alias("gap_seconds"))


def long_form(readings: DataFrame) -> DataFrame:
    return reshape.melt(readings, ["device_id", "reading_uts", "created_uts"], ALL_MEASURES, "measure", "value",
                        cast="double").withColumn("measure", F.lower("measure"))


def device_year_grid(devices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every device with every calendar year; the calendar has a fixed, small size and is broadcast."""
    return joins.cross(devices.select("device_id", "gmt_offset", "dst_offset"),
                       calendar.select("year", "dst_start_uts", "dst_end_uts"), right_rows_bound=1000) \
        .select("device_id", "year", "gmt_offset", "dst_offset", "dst_start_uts", "dst_end_uts")


def device_flags(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", indicator(F.col("active_flag") == 1).alias("is_active"),
                          indicator(F.col("dst_offset").isNotNull()).alias("has_dst"),
                          indicator(F.col("device_token") != F.trim("device_token")).alias("token_padded"))


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder

def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "readings"), load(spark, data_dir, "devices"), load(spark, data_dir, "dst_calendar")


def _written_level(spark: SparkSession, data_dir: str, level: str, store: str | None) -> DataFrame:
    """Overwrite the levels of a store folder (a new one unless given) from all readings; returns the stored level."""
    from tablecraft.plans.sensor_rollup import stored_level, write_levels
    from tablecraft.session import work_path
    store = store or work_path(spark, "sensor-levels")
    write_levels(spark, localize(*_inputs(spark, data_dir)), store, up_to=level)
    return stored_level(spark, store, level)


def run_sensor_hourly_local_means(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _written_level(spark, data_dir, "hourly", store).select(*HOURLY_COLUMNS)


def run_sensor_daily_local_means(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _written_level(spark, data_dir, "daily", store)


def run_sensor_monthly_local_means(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _written_level(spark, data_dir, "monthly", store)


def current_run(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """(run_start, mark) of the run table: one small aggregate row brought to the driver."""
    row = run_bounds(load(spark, data_dir, "job_runs")).first()
    if row is None or row.run_start is None:
        raise ValueError("no run in progress")
    return int(row.run_start), int(row.mark)


def run_sensor_incremental_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One run of the incremental rollup job against a store folder (a new one unless given); returns the hourly
    rows it restated."""
    from tablecraft.plans.sensor_rollup import run_once
    from tablecraft.session import work_path
    return run_once(spark, *_inputs(spark, data_dir), load(spark, data_dir, "job_runs"),
                    store or work_path(spark, "sensor-store"))


def run_sensor_serving_windows(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the recent windows of all three levels into a store's serving table; returns the rows published."""
    from tablecraft.plans.sensor_rollup import stored_level, upsert_serving
    from tablecraft.session import work_path
    run_start, _ = current_run(spark, data_dir)
    store = store or work_path(spark, "sensor-levels")
    monthly = _written_level(spark, data_dir, "monthly", store)
    rows = serving_rows(*[stored_level(spark, store, level) for level in ("hourly", "daily")], monthly, run_start)
    upsert_serving(spark, f"{store}/serving", rows)
    return rows


def run_reading_reference_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablecraft.session import work_path
    return split_by_reference(*_inputs(spark, data_dir), work_path(spark, "readings-checked"))


def run_device_pm25_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm25_profile(load(spark, data_dir, "readings"))


def run_reading_bounds_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounds_profile(load(spark, data_dir, "readings"))


def run_peak_pm25_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_pm25(load(spark, data_dir, "readings"))


def run_reading_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours(load(spark, data_dir, "readings"))


def run_readings_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_form(load(spark, data_dir, "readings"))


def run_device_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_year_grid(load(spark, data_dir, "devices"), load(spark, data_dir, "dst_calendar"))


def run_device_indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_flags(load(spark, data_dir, "devices"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Means are rounded exactly with integer arithmetic on values scaled by 1e9.

def _exact_mean_sql(col: str) -> str:
    n = f"sum(CAST(round({col} * 1000000000) AS HUGEINT))"
    d = f"count({col})"
    return (f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d} * 10000000) // (2 * {d} * 10000000)) "
            f"AS DOUBLE) / 100 END")


def _weighted_sql(col: str) -> str:
    n = f"sum(CAST(round({col} * 100) AS HUGEINT) * record_count)"
    d = "sum(record_count)"
    return (f"CASE WHEN count({col}) > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / 100 "
            f"END")


LOCALIZED_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
j AS (SELECT r.*, CASE WHEN r.reading_uts BETWEEN c.dst_start_uts AND c.dst_end_uts THEN d.dst_offset
                       ELSE d.gmt_offset END AS off
      FROM r JOIN devices d ON d.device_id = r.device_id AND d.active_flag = 1
             JOIN dst_calendar c ON c.year = year(to_timestamp(r.reading_uts)))
SELECT *, strftime(to_timestamp(reading_uts + CAST(round(3600 * off) AS BIGINT)), '%Y%m%d%H') AS local_hour,
          strftime(to_timestamp(reading_uts + CAST(round(3600 * off) AS BIGINT)), '%Y%m%d') AS local_date
FROM j WHERE off IS NOT NULL
"""

HOURLY_SQL = f"""
SELECT device_id, local_date, local_hour, {_exact_mean_sql('ultrafine')} AS avg_ultrafine,
       {_exact_mean_sql('pm2_5')} AS avg_pm2_5, {_exact_mean_sql('aqi')} AS avg_aqi, count(*) AS record_count
FROM ({LOCALIZED_SQL}) GROUP BY device_id, local_date, local_hour
"""

DAILY_SQL = f"""
SELECT device_id, local_date, substr(local_date, 1, 6) AS month, {_weighted_sql('avg_ultrafine')} AS avg_ultrafine,
       {_weighted_sql('avg_pm2_5')} AS avg_pm2_5, {_weighted_sql('avg_aqi')} AS avg_aqi,
       CAST(sum(record_count) AS BIGINT) AS record_count
FROM ({HOURLY_SQL}) GROUP BY device_id, local_date
"""

MONTHLY_SQL = f"""
SELECT device_id, month, substr(month, 1, 4) AS year, {_weighted_sql('avg_ultrafine')} AS avg_ultrafine,
       {_weighted_sql('avg_pm2_5')} AS avg_pm2_5, {_weighted_sql('avg_aqi')} AS avg_aqi,
       CAST(sum(record_count) AS BIGINT) AS record_count
FROM ({DAILY_SQL}) GROUP BY device_id, month
"""

RUN_SQL = """
SELECT (SELECT max(process_start_uts) FROM job_runs WHERE status = 'Running') AS run_start,
       coalesce((SELECT max(process_start_uts) FROM job_runs WHERE status = 'Processed'
                 AND process_start_uts < (SELECT max(process_start_uts) FROM job_runs WHERE status = 'Running')), 0)
       AS mark
"""

INCREMENTAL_SQL = f"""
WITH b AS ({RUN_SQL}),
known AS (SELECT * FROM ({LOCALIZED_SQL}) WHERE created_uts <= (SELECT run_start FROM b)),
touched AS (SELECT DISTINCT device_id, local_hour FROM known WHERE created_uts > (SELECT mark FROM b))
SELECT device_id, local_date, local_hour, {_exact_mean_sql('ultrafine')} AS avg_ultrafine,
       {_exact_mean_sql('pm2_5')} AS avg_pm2_5, {_exact_mean_sql('aqi')} AS avg_aqi, count(*) AS record_count
FROM known SEMI JOIN touched USING (device_id, local_hour) GROUP BY device_id, local_date, local_hour
"""

SERVING_SQL = f"""
WITH b AS ({RUN_SQL}), h AS ({HOURLY_SQL}), d AS ({DAILY_SQL}), m AS ({MONTHLY_SQL})
SELECT 'hour' AS grain, device_id, local_hour AS period, avg_ultrafine, avg_pm2_5, avg_aqi, record_count FROM h
 WHERE local_hour >= strftime(to_timestamp((SELECT run_start FROM b) - 86400), '%Y%m%d%H')
UNION ALL
SELECT 'day', device_id, local_date, avg_ultrafine, avg_pm2_5, avg_aqi, record_count FROM d
 WHERE local_date >= strftime(to_timestamp((SELECT run_start FROM b) - 30 * 86400), '%Y%m%d')
UNION ALL
SELECT 'month', device_id, month, avg_ultrafine, avg_pm2_5, avg_aqi, record_count FROM m
 WHERE month >= strftime(to_timestamp((SELECT run_start FROM b) - 365 * 86400), '%Y%m')
"""

REJECTS_SQL = """
SELECT r.device_id, r.reading_uts, r.created_uts,
  CASE WHEN d.device_id IS NULL THEN 'unknown_device'
       WHEN d.active_flag IS DISTINCT FROM 1 THEN 'inactive_device'
       WHEN c.year IS NULL THEN 'no_calendar_year' END AS reason
FROM readings r LEFT JOIN devices d ON d.device_id = r.device_id
LEFT JOIN dst_calendar c ON c.year = year(to_timestamp(r.reading_uts))
WHERE d.device_id IS NULL OR d.active_flag IS DISTINCT FROM 1 OR c.year IS NULL
"""

PM25_PROFILE_SQL = """
SELECT device_id, count(*) AS rows, count(pm2_5) AS pm2_5_count, avg(pm2_5) AS pm2_5_mean,
       stddev_samp(pm2_5) AS pm2_5_stddev, min(pm2_5) AS pm2_5_min, max(pm2_5) AS pm2_5_max
FROM readings GROUP BY device_id
"""

BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"count(*) - count({c}) AS null_count, count(*) AS row_count FROM readings" for c in ALL_MEASURES)

PEAK_SQL = """
SELECT r.* FROM readings r JOIN (SELECT device_id, max(pm2_5) AS m FROM readings GROUP BY 1) p
  ON p.device_id = r.device_id AND r.pm2_5 = p.m
"""

NEIGHBOURS_SQL = """
SELECT device_id, reading_uts,
       lag(reading_uts) OVER w AS prev_reading_uts, lead(reading_uts) OVER w AS next_reading_uts,
       reading_uts - lag(reading_uts) OVER w AS gap_seconds
FROM (SELECT DISTINCT * FROM readings) WINDOW w AS (PARTITION BY device_id ORDER BY reading_uts)
"""

LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT device_id, reading_uts, created_uts, '{c}' AS measure, {c} AS value FROM readings"
    for c in ALL_MEASURES)

GRID_SQL = """
SELECT d.device_id, c.year, d.gmt_offset, d.dst_offset, c.dst_start_uts, c.dst_end_uts
FROM devices d CROSS JOIN dst_calendar c
"""

FLAGS_SQL = """
SELECT device_id, CASE WHEN active_flag = 1 THEN 1 ELSE 0 END AS is_active,
       CASE WHEN dst_offset IS NOT NULL THEN 1 ELSE 0 END AS has_dst,
       CASE WHEN device_token <> trim(device_token, ' ') THEN 1 ELSE 0 END AS token_padded
FROM devices
"""


def measure_summary(readings: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every measure, typed, in one pass."""
    return aggregates.describe(readings, ALL_MEASURES)


def run_reading_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_summary(load(spark, data_dir, "readings"))


MEASURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM readings" for c in ALL_MEASURES)

"""The incremental sensor rollup as a restartable job over a store folder.

Layout of the store::

    hourly/local_date=<yyyyMMdd>/   hourly means, one partition per local date
    daily/month=<yyyyMM>/           daily means, one partition per month
    monthly/year=<yyyy>/            monthly means, one partition per year
    serving/                        rows published for the last day, 30 days and 365 days
    archive/run_id=<n>/             the new readings each run picked up
    runs/                           the job's own run log

A run picks up readings that arrived after the high-water mark (the greatest start of a processed run before this
one) up to this run's start, finds the local dates they touch, and recomputes every device of those dates from all
readings known at the run start. Because a partition holds every device of its date (or month, or year), each level
is recomputed whole for the touched partitions and written with dynamic partition overwrite: the daily level for the
touched months from the stored hourly level, and the monthly level for the touched years from the stored daily level.
Every write replaces what it writes, and the run is recorded only after all of them, so a run that stops part-way is
simply run again. A store whose levels were never written to the end (a new store, or one whose first run stopped) is
filled from all readings known at the run start, so the stored levels always cover the whole history.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecraft.plans import sensors
from tablecraft.session import work_path
from tablecraft.sources.mutations import merged, recover, replace_table
from tablecraft.sources.tables import load

RUN_LOG_SCHEMA = StructType([StructField("run_id", LongType()), StructField("status", StringType()),
                             StructField("process_start_uts", LongType()), StructField("recorded_uts", LongType())])
#: Written once all levels of a store are complete.
FILLED = "filled"
_MEANS = ", ".join(f"avg_{m} double" for m in sensors.MEASURES)
LEVEL_SCHEMAS = {
    "hourly": f"device_id bigint, local_date string, local_hour string, {_MEANS}, record_count bigint",
    "daily": f"device_id bigint, local_date string, month string, {_MEANS}, record_count bigint",
    "monthly": f"device_id bigint, month string, year string, {_MEANS}, record_count bigint",
}


def stored_level(spark: SparkSession, store: str, level: str) -> DataFrame:
    """A stored level (hourly, daily or monthly) with its partition column read as text."""
    path = f"{store}/{level}"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEVEL_SCHEMAS[level])
    columns = [field.split()[0] for field in LEVEL_SCHEMAS[level].split(", ")]
    return spark.read.schema(LEVEL_SCHEMAS[level]).parquet(path).select(*columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/runs"
    if not _exists(spark, path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def bounds(spark: SparkSession, runs: DataFrame, store: str) -> tuple[int, int, int]:
    """(run_id, run_start, mark) from the run table and the job's own log: one small row to the driver."""
    current = runs.filter(F.col("status") == "Running").orderBy(F.col("process_start_uts").desc()).select(
        "run_id", "process_start_uts").first()
    if current is None:
        raise ValueError("no run in progress")
    run_id, run_start = int(current.run_id), int(current.process_start_uts)
    done = (runs.filter(F.col("status") == "Processed").select("process_start_uts")
            .unionByName(run_log(spark, store).filter(F.col("status") == "Processed")
                         .filter(F.col("run_id") != run_id).select("process_start_uts")))
    mark = done.filter(F.col("process_start_uts") < run_start).agg(F.max("process_start_uts")).first()[0]
    return run_id, run_start, int(mark or 0)


def largest_offset(devices: DataFrame) -> int:
    """Seconds by which local time can differ from UTC at most, over all devices and in daylight-saving time too."""
    hours = F.abs("gmt_offset") + F.abs(F.coalesce("dst_offset", F.lit(0.0)))
    return math.ceil(3600 * (devices.agg(F.max(hours)).first()[0] or 0))


def history_ranges(dates: list[str], margin: int) -> list[tuple[int, int]]:
    """UTC epoch ranges that contain every reading whose local date is one of ``dates`` (yyyyMMdd), merged, when local
    time differs from UTC by at most ``margin`` seconds."""
    import datetime as dt
    spans = []
    for d in sorted(dates):
        start = int(dt.datetime.strptime(d, "%Y%m%d").replace(tzinfo=dt.timezone.utc).timestamp())
        spans.append((start - margin, start + 86400 + margin))
    merged: list[tuple[int, int]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def history(readings: DataFrame, devices: DataFrame, calendar: DataFrame, run_start: int,
            dates: list[str]) -> DataFrame:
    """Localised readings known at ``run_start`` whose reading time can fall on one of the local ``dates``; the
    reading-time ranges are a plain filter on the scan, so Parquet statistics skip the rest."""
    in_ranges = None
    for lo, hi in history_ranges(dates, largest_offset(devices)):
        c = F.col("reading_uts").between(lo, hi)
        in_ranges = c if in_ranges is None else in_ranges | c
    return sensors.localize(readings.filter((F.col("created_uts") <= run_start) & in_ranges), devices, calendar)


def run_once(spark: SparkSession, readings: DataFrame, devices: DataFrame, calendar: DataFrame, runs: DataFrame,
             store: str) -> DataFrame:
    """Run the rollup for the run in progress and return the restated hourly rows of the touched device hours.

    Only the history of the touched local dates is read: their UTC ranges (widened by the largest time-zone
    offset) become a filter on ``reading_uts`` that Parquet statistics can use to skip row groups. The touched
    dates of one run are a short list and are the only thing collected.
    """
    run_id, run_start, mark = bounds(spark, runs, store)
    arrived = F.col("created_uts") <= run_start
    new = sensors.localize(readings.filter(arrived & (F.col("created_uts") > mark)), devices, calendar)
    touched_hours = new.select("device_id", "local_hour").distinct()
    dates = [r.local_date for r in new.select("local_date").distinct().collect()]
    hourly_cols = sensors.HOURLY_COLUMNS
    filled = _exists(spark, f"{store}/{FILLED}")
    if not filled:
        known = sensors.localize(readings.filter(arrived), devices, calendar)
        write_levels(spark, known, store)
        _publish(spark, store, run_start)
        spark.range(1).write.mode("overwrite").parquet(f"{store}/{FILLED}")
    if not dates:
        _record(spark, store, [(run_id, run_start)])
        return spark.createDataFrame([], sensors.LEVEL_SCHEMA_HOURLY)
    if filled:
        restate_dates(spark, readings, devices, calendar, store, run_start, dates)
        _publish(spark, store, run_start)

    # Archive what this run picked up (replaces this run's folder on a rerun), then record the run.
    (readings.filter((F.col("created_uts") > mark) & (F.col("created_uts") <= run_start))
     .write.mode("overwrite").parquet(f"{store}/archive/run_id={run_id}"))
    _record(spark, store, [(run_id, run_start)])
    restated = stored_level(spark, store, "hourly")
    return restated.join(touched_hours, ["device_id", "local_hour"], "left_semi").select(*hourly_cols)


def restate_dates(spark: SparkSession, readings: DataFrame, devices: DataFrame, calendar: DataFrame, store: str,
                  run_start: int, dates: list[str]) -> None:
    """Overwrite the stored partitions of all levels that the local ``dates`` fall in, from what is known at
    ``run_start``. The rest of the store must be complete."""
    touched_dates = spark.createDataFrame([(d,) for d in dates], "local_date string")
    known = history(readings, devices, calendar, run_start, dates)

    # Hourly: every device of every touched local date, from all readings known at the run start.
    hourly = sensors.hourly_means(known.join(F.broadcast(touched_dates), "local_date", "left_semi"))
    _overwrite(hourly.select(*sensors.HOURLY_COLUMNS), "local_date", f"{store}/hourly")

    # Daily: whole touched months, from the stored hourly level (partition filters on the date folders).
    months = sorted({d[:6] for d in dates})
    stored_hourly = stored_level(spark, store, "hourly").filter(F.substring("local_date", 1, 6).isin(*months))
    daily = sensors.daily_means(_gathered(stored_hourly, "local_date"))
    _overwrite(daily, "month", f"{store}/daily")

    # Monthly: whole touched years, from the stored daily level (partition filters on the month folders).
    years = sorted({m[:4] for m in months})
    stored_daily = stored_level(spark, store, "daily").filter(F.substring("month", 1, 4).isin(*years))
    monthly = sensors.monthly_means(_gathered(stored_daily, "month"))
    _overwrite(monthly, "year", f"{store}/monthly")


def replay_runs(spark: SparkSession, readings: DataFrame, devices: DataFrame, calendar: DataFrame, runs: DataFrame,
                store: str, runs_at_once: int = 120) -> DataFrame:
    """Bring the levels of ``store`` up to the last processed run by replaying the processed runs of ``runs`` in order.

    Runs that the store has recorded are skipped, so a replay that stopped goes on where it was. ``runs_at_once``
    consecutive runs are caught up in one step, which takes the readings of all of them and restates every date that
    these touch; with 1, each run is a step of its own. The stored levels are the same with any number. Nothing is
    published or archived for past runs. Returns the stored levels, see :func:`all_levels`.
    """
    # The run table and the store's log are control tables with one short row per run.
    recorded = run_log(spark, store).agg(F.max("process_start_uts")).first()[0]
    due = runs.filter((F.col("status") == "Processed") & F.col("process_start_uts").isNotNull())
    if recorded is not None:
        due = due.filter(F.col("process_start_uts") > recorded)
    due = sorted((r.process_start_uts, r.run_id) for r in due.select("process_start_uts", "run_id").distinct().collect())
    mark = recorded
    for at in range(0, len(due), runs_at_once):
        step = due[at:at + runs_at_once]
        run_start = step[-1][0]
        arrived = readings.filter(F.col("created_uts") <= run_start)
        new = arrived if mark is None else arrived.filter(F.col("created_uts") > mark)
        dates = [r.local_date for r in
                 sensors.localize(new, devices, calendar).select("local_date").distinct().collect()]
        if dates:
            restate_dates(spark, readings, devices, calendar, store, run_start, dates)
        _record(spark, store, [(run_id, start) for start, run_id in step])
        mark = run_start
    if due:
        spark.range(1).write.mode("overwrite").parquet(f"{store}/{FILLED}")
    return all_levels(spark, store)


def all_levels(spark: SparkSession, store: str) -> DataFrame:
    """The stored levels in one table: ``grain`` (hour, day or month), ``device_id``, ``period``, means and count."""
    parts = [stored_level(spark, store, level).select(
        F.lit(grain).alias("grain"), "device_id", F.col(period).alias("period"),
        *[f"avg_{m}" for m in sensors.MEASURES], "record_count")
        for level, grain, period in (("hourly", "hour", "local_hour"), ("daily", "day", "local_date"),
                                     ("monthly", "month", "month"))]
    return parts[0].union(parts[1]).union(parts[2])


def run_replayed_levels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replay all processed runs into a store folder (a new one unless given) and return its levels."""
    readings, devices, calendar, runs = (load(spark, data_dir, t)
                                         for t in ("readings", "devices", "dst_calendar", "job_runs"))
    return replay_runs(spark, readings, devices, calendar, runs, store or work_path(spark, "sensor-store"))


def _gathered(level: DataFrame, period: str) -> DataFrame:
    """The rows of a stored level, those of a device and ``period`` together. They are aggregated only then: most
    devices report too seldom for a first pass over the files to merge many rows, and its memory would grow with the
    files."""
    return level.repartition(sensors.task_count(level), "device_id", period)


def _overwrite(rows: DataFrame, column: str, path: str) -> None:
    """Replace the partitions that ``rows`` fall in. The rows of a partition are gathered first, so that it has one file
    and not one from every task; Spark splits a partition that is too large for one task."""
    rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def write_levels(spark: SparkSession, localised: DataFrame, store: str, up_to: str = "monthly") -> None:
    """Write the levels whole from localised readings, each from the stored level below, as far as ``up_to``."""
    hourly = sensors.hourly_means(localised).select(*sensors.HOURLY_COLUMNS)
    _overwrite(hourly, "local_date", f"{store}/hourly")
    if up_to == "hourly":
        return
    daily = sensors.daily_means(_gathered(stored_level(spark, store, "hourly"), "local_date"))
    _overwrite(daily, "month", f"{store}/daily")
    if up_to == "daily":
        return
    monthly = sensors.monthly_means(_gathered(stored_level(spark, store, "daily"), "month"))
    _overwrite(monthly, "year", f"{store}/monthly")


def _publish(spark: SparkSession, store: str, run_start: int) -> None:
    """Upsert the recent windows into the serving store by grain, device and period."""
    levels = [stored_level(spark, store, level) for level in ("hourly", "daily", "monthly")]
    upsert_serving(spark, f"{store}/serving", sensors.serving_rows(*levels, run_start))


def upsert_serving(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Replace the rows of ``path`` that ``rows`` have newer versions of and add the new ones. A folder that was never
    written to its end is not a table yet; it is put aside."""
    keys = ["grain", "device_id", "period"]
    if not recover(spark, path) or not _exists(spark, f"{path}/_SUCCESS"):
        replace_table(spark, path, rows)
        return
    current = spark.read.parquet(path)
    # The new version is materialised before the swap, since it is computed from the table it replaces.
    replace_table(spark, path, merged(current, rows, keys))


def _record(spark: SparkSession, store: str, runs: list[tuple[int, int]]) -> None:
    """Log runs, given as (run_id, run_start), as processed."""
    rows = [(run_id, "Processed", run_start, int(time.time())) for run_id, run_start in runs]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): one full computation over what had arrived by the last processed run.

REPLAYED_LEVELS_SQL = f"""
SELECT 'hour' AS grain, device_id, local_hour AS period, avg_ultrafine, avg_pm2_5, avg_aqi, record_count
FROM ({sensors.HOURLY_SQL})
UNION ALL
SELECT 'day', device_id, local_date, avg_ultrafine, avg_pm2_5, avg_aqi, record_count FROM ({sensors.DAILY_SQL})
UNION ALL
SELECT 'month', device_id, month, avg_ultrafine, avg_pm2_5, avg_aqi, record_count FROM ({sensors.MONTHLY_SQL})
""".replace("FROM readings)", """FROM readings WHERE created_uts <=
  (SELECT max(process_start_uts) FROM job_runs WHERE status = 'Processed'))""")

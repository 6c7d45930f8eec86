import pytest
from pyspark.sql import functions as F

from tablecraft.plans import sensor_rollup, sensors
from tests.oracle import assert_matches_sql, assert_same_rows, spark_rows

RUNS_SCHEMA = "run_id bigint, status string, process_start_uts bigint"


def _runs(spark, starts, done):
    rows = [(i + 1, "Processed" if i < done else "Running", s) for i, s in enumerate(starts[: done + 1])]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def test_runs_in_order_equal_one_full_computation(spark, mid_dir, tmp_path):
    readings = spark.read.parquet(f"{mid_dir}/readings.parquet")
    devices = spark.read.parquet(f"{mid_dir}/devices.parquet")
    calendar = spark.read.parquet(f"{mid_dir}/dst_calendar.parquet")
    lo, hi = readings.agg(F.min("created_uts"), F.max("created_uts")).first()
    starts = [lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi - 86400 * 5]
    store = str(tmp_path / "store")
    for done in range(len(starts)):
        out = sensor_rollup.run_once(spark, readings, devices, calendar, _runs(spark, starts, done), store)
    last = starts[-1]
    known = sensors.localize(readings.filter(F.col("created_uts") <= last), devices, calendar)
    full_hourly = sensors.hourly_means(known).select(*sensors.HOURLY_COLUMNS)
    full_daily = sensors.daily_means(full_hourly)
    full_monthly = sensors.monthly_means(full_daily)
    stored = {lvl: sensor_rollup.stored_level(spark, store, lvl) for lvl in ("hourly", "daily", "monthly")}
    assert_same_rows(spark_rows(stored["hourly"].select(*full_hourly.columns)), spark_rows(full_hourly))
    assert_same_rows(spark_rows(stored["daily"].select(*full_daily.columns)), spark_rows(full_daily))
    assert_same_rows(spark_rows(stored["monthly"].select(*full_monthly.columns)), spark_rows(full_monthly))
    # The last run's output is the restatement of the hours its new readings touched.
    expected = sensors.incremental_hours(readings, devices, calendar, last, starts[-2])
    assert_same_rows(spark_rows(out), spark_rows(expected))
    # Rerunning the same run changes nothing.
    before = sorted(spark_rows(spark.read.parquet(f"{store}/hourly")))
    sensor_rollup.run_once(spark, readings, devices, calendar, _runs(spark, starts, len(starts) - 1), store)
    assert sorted(spark_rows(spark.read.parquet(f"{store}/hourly"))) == before
    serving = spark.read.parquet(f"{store}/serving")
    assert serving.groupBy("grain", "device_id", "period").count().filter("count > 1").count() == 0


def test_tasks_of_every_level_follow_the_number_of_rows(spark, small_dir, tmp_path, monkeypatch):
    levels = {}
    for name in ("daily_means", "monthly_means"):
        def means(below, name=name, make=getattr(sensors, name)):
            levels[name] = below.rdd.getNumPartitions(), below.count()
            return make(below)
        monkeypatch.setattr(sensors, name, means)
    monkeypatch.setattr(sensors, "READINGS_PER_TASK", 20)
    sensors.run_sensor_monthly_local_means(spark, small_dir, str(tmp_path / "store"))
    assert set(levels) == {"daily_means", "monthly_means"}
    for tasks, rows in levels.values():
        assert rows > 20 * spark.sparkContext.defaultParallelism and tasks == -(-rows // 20)


def test_run_with_no_new_readings_only_records_the_run(spark, mid_dir, tmp_path):
    readings = spark.read.parquet(f"{mid_dir}/readings.parquet")
    devices = spark.read.parquet(f"{mid_dir}/devices.parquet")
    calendar = spark.read.parquet(f"{mid_dir}/dst_calendar.parquet")
    store = str(tmp_path / "store")
    runs = spark.createDataFrame([(1, "Running", 0)], RUNS_SCHEMA)
    out = sensor_rollup.run_once(spark, readings, devices, calendar, runs, store)
    assert out.count() == 0
    assert [r.run_id for r in spark.read.parquet(f"{store}/runs").collect()] == [1]


def test_history_ranges_cover_local_dates_and_merge():
    margin = 20 * 3600
    ranges = sensor_rollup.history_ranges(["20240102", "20240101", "20240301"], margin)
    day = 86400
    jan1 = 1704067200
    assert ranges == [(jan1 - margin, jan1 + 2 * day + margin), (1709251200 - margin, 1709251200 + day + margin)]


def test_first_run_fills_the_levels_even_after_earlier_runs_elsewhere(spark, small_dir, tmp_path):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "devices", "dst_calendar")]
    lo, hi = tables[0].agg(F.min("created_uts"), F.max("created_uts")).first()
    runs, store = _runs(spark, [hi - 86400 * 9, hi], 1), str(tmp_path / "store")
    # A first run that stopped after its first write left only part of a level.
    hourly = sensors.hourly_means(sensors.localize(*tables)).select(*sensors.HOURLY_COLUMNS)
    hourly.limit(20).write.partitionBy("local_date").parquet(f"{store}/hourly")
    sensor_rollup.run_once(spark, *tables, runs, store)
    assert_same_rows(spark_rows(sensor_rollup.stored_level(spark, store, "hourly").select(*hourly.columns)),
                     spark_rows(hourly))
    serving = spark.read.parquet(f"{store}/serving")
    published = serving.count()
    # A swap that stopped between its renames left no serving table.
    (tmp_path / "store" / "serving").rename(tmp_path / "store" / "serving.replaced-1")
    sensor_rollup.upsert_serving(spark, f"{store}/serving", spark.createDataFrame([], serving.schema))
    assert spark.read.parquet(f"{store}/serving").count() == published > 0


def test_replayed_runs_equal_one_full_computation(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(sensor_rollup.run_replayed_levels(spark, folder), folder, sensor_rollup.REPLAYED_LEVELS_SQL)


def test_a_stopped_replay_goes_on_and_a_repeated_one_changes_nothing(spark, small_dir, tmp_path, monkeypatch):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "devices", "dst_calendar")]
    lo, hi = tables[0].agg(F.min("created_uts"), F.max("created_uts")).first()
    runs = spark.createDataFrame([(i, "Failed" if i == 2 else "Processed", lo + (hi - lo) * (i + 1) // 5)
                                  for i in range(4)], RUNS_SCHEMA)
    whole = spark_rows(sensor_rollup.replay_runs(spark, *tables, runs, str(tmp_path / "whole")))
    store, record = str(tmp_path / "stopped"), sensor_rollup._record

    def stop(spark, store, done):
        if done[0][0] == 1:
            raise RuntimeError("stopped")
        record(spark, store, done)

    # The second run stops after its writes, before it is recorded.
    monkeypatch.setattr(sensor_rollup, "_record", stop)
    with pytest.raises(RuntimeError):
        sensor_rollup.replay_runs(spark, *tables, runs, store, runs_at_once=1)
    monkeypatch.undo()
    for _ in range(2):
        assert_same_rows(spark_rows(sensor_rollup.replay_runs(spark, *tables, runs, store, runs_at_once=1)), whole)
    assert [r.run_id for r in sensor_rollup.run_log(spark, store).orderBy("run_id").collect()] == [0, 1, 3]
    none = runs.where("status = 'Running'")
    assert sensor_rollup.replay_runs(spark, *tables, none, str(tmp_path / "none")).count() == 0


def test_levels_have_one_file_per_partition(spark, small_dir, tmp_path):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "devices", "dst_calendar")]
    known = sensors.localize(tables[0].repartition(16), *tables[1:])
    sensor_rollup.write_levels(spark, known, str(tmp_path))
    for level in ("hourly", "daily", "monthly"):
        folders = [d for d in (tmp_path / level).iterdir() if d.is_dir()]
        assert len(folders) == len(list((tmp_path / level).glob("*/*.parquet"))) > 0


def test_a_first_publish_that_stopped_is_done_again(spark, tmp_path):
    rows = spark.createDataFrame([("hour", 1, "2024010100", 2.5)], "grain string, device_id long, period string, value double")
    (tmp_path / "serving" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        sensor_rollup.upsert_serving(spark, str(tmp_path / "serving"), rows)
        assert spark.read.parquet(str(tmp_path / "serving")).collect() == rows.collect()

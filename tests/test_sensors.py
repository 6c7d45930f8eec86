import pytest

from tablecraft.plans import sensors
from tests.oracle import assert_matches_sql

CASES = [
    (sensors.run_sensor_hourly_local_means, sensors.HOURLY_SQL),
    (sensors.run_sensor_daily_local_means, sensors.DAILY_SQL),
    (sensors.run_sensor_monthly_local_means, sensors.MONTHLY_SQL),
    (sensors.run_sensor_incremental_rollup, sensors.INCREMENTAL_SQL),
    (sensors.run_sensor_serving_windows, sensors.SERVING_SQL),
    (sensors.run_reading_reference_rejects, sensors.REJECTS_SQL),
    (sensors.run_device_pm25_profile, sensors.PM25_PROFILE_SQL),
    (sensors.run_reading_bounds_profile, sensors.BOUNDS_SQL),
    (sensors.run_peak_pm25_readings, sensors.PEAK_SQL),
    (sensors.run_reading_neighbours, sensors.NEIGHBOURS_SQL),
    (sensors.run_readings_long_form, sensors.LONG_FORM_SQL),
    (sensors.run_device_year_grid, sensors.GRID_SQL),
    (sensors.run_device_indicator_flags, sensors.FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_queries_match_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_tasks_hold_a_bounded_number_of_readings(spark, monkeypatch):
    monkeypatch.setattr(sensors, "READINGS_PER_TASK", 100)
    readings = spark.range(5000).selectExpr(
        "id % 7 AS device_id", "1704067200 + 600 * id AS reading_uts", "1D AS temperature", "1D AS humidity",
        "1D AS ultrafine", "1D AS pm2_5", "1D AS aqi", "1704067200 + 600 * id AS created_uts")
    devices = spark.range(7).selectExpr("id AS device_id", "1 AS active_flag", "1D AS gmt_offset", "2D AS dst_offset")
    calendar = spark.sql("SELECT 2024 AS year, 1710054000L AS dst_start_uts, 1730613600L AS dst_end_uts")
    local = sensors.localize(readings.union(readings.limit(50)), devices, calendar)
    assert local.rdd.getNumPartitions() == 51 and local.count() == 5000

"""Sliced sequence analyses give the same answers however finely the timeline is cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millstream.plans import timeseries
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

QUERIES = {
    "status_transitions": timeseries.status_transitions,
    "failure_episodes": timeseries.failure_episodes,
    "mean_time_between_failures": timeseries.mean_time_between_failures,
}


def test_tiny_slices_on_odd_rows(spark):
    tables = tables_dir("odd")
    assert_matches_sql(timeseries.failure_episodes(spark, tables, slice_rows=2), "failure_episodes", tables)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("part_us", [7_000_000, 60_000_000, 3_600_000_000])
def test_rolling_windows_with_any_parts(spark, folder, part_us):
    tables = tables_dir(folder)
    out = timeseries.rolling_hour_averages(spark, tables, part_us=part_us)
    assert_matches_sql(out, "rolling_hour_averages", tables)


def _silver(spark, folder, rows):
    """A silver table of the given (timestamp, temperature) readings of one machine, made up for the test."""
    table = spark.createDataFrame(
        [(f"e{i}", "MCH-1", ts, temperature) for i, (ts, temperature) in enumerate(rows)],
        "event_id string, machine_id string, timestamp timestamp, temperature double",
    )
    table.withColumn("vibration", F.lit(None).cast("double")).write.parquet(str(folder / "silver_events.parquet"))
    return str(folder)


def test_a_huge_reading_leaves_later_windows_exact(spark, tmp_path):
    start = dt.datetime(2025, 1, 1, 9, 30, tzinfo=dt.timezone.utc)
    minutes = [0, 60, 61, 90, 150, 151]
    values = [1e17, 60.0, 70.0, 71.0, float("nan"), 5.0]
    tables = _silver(spark, tmp_path, [(start + dt.timedelta(minutes=m), v) for m, v in zip(minutes, values)])
    rows = timeseries.rolling_hour_averages(spark, tables).orderBy("event_id").collect()
    assert [r.window_events for r in rows] == [1, 2, 2, 3, 2, 2]
    means = [r.rolling_avg_temperature for r in rows]
    assert means[:4] == [1e17, (1e17 + 60) / 2, 65.0, 67.0]
    assert all(m != m for m in means[4:])
    assert all(r.rolling_avg_vibration is None for r in rows)


def test_missing_hours_of_a_clock_reset(spark, tmp_path):
    day = dt.datetime(2025, 1, 1, 9, 30, tzinfo=dt.timezone.utc)
    early = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    tables = _silver(spark, tmp_path, [(early, 1.0), (day, 1.0), (day + dt.timedelta(hours=3), 1.0)])
    hours = [r.hour_start for r in timeseries.missing_machine_hours(spark, tables).collect()]
    assert len(hours) == len(set(hours)) == (366 * 24 + 9 - 1) + 2

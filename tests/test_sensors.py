"""Sensor reports against reference SQL and plain Python, with results worked out by hand."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from millstream.plans import sensors
from millstream.plans import tables as T
from millstream.schemas import MACHINE_SCHEMA, SILVER_SCHEMA
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]
DAY = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["regular_sensor_series", "shared_cause_failures", "readings_before_failure"])
def test_equal_to_reference_sql(spark, name, folder):
    slices = {} if name == "shared_cause_failures" else {"slice_rows": 3 if folder == "odd" else 200_000}
    assert_matches_sql(getattr(sensors, name)(spark, tables_dir(folder), **slices), name, tables_dir(folder))


def made_up(spark, folder, readings, machines=()):
    """Tables holding readings of (machine, minutes since DAY, status, temperature), made up for the test."""
    rows = [
        (str(i), m, DAY + dt.timedelta(minutes=at), t, None, None, status, 0, status == "FAILURE", DAY, 2024, 5, 1, 0)
        for i, (m, at, status, t) in enumerate(readings)
    ]
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(f"{folder}/silver_events.parquet")
    catalogue = [(m, kind, None, None, place, None, 100.0, None, None) for m, kind, place in machines]
    spark.createDataFrame(catalogue, MACHINE_SCHEMA).write.parquet(f"{folder}/machines.parquet")
    return str(folder)


def test_grid_worked_out_by_hand(spark, tmp_path):
    readings = [("a", 605, "OK", 60.0), ("a", 625, "ALERT", 70.0), ("a", 700, "OK", 50.0), ("b", 610, "OK", float("inf"))]
    got = sensors.regular_sensor_series(spark, made_up(spark, tmp_path, readings)).orderBy("grid_ts").collect()
    assert [((r.grid_ts - DAY).seconds // 60, r.temperature, r.vibration) for r in got] == [(610, 62.5, None), (620, 67.5, None), (700, 50.0, None)]


def test_failing_together_worked_out_by_hand(spark, tmp_path):
    names = [f"m{i}" for i in range(10)]
    readings = [(m, 15 * slot, "OK", 1.0) for m in names for slot in range(40)] + [(m, 100, "FAILURE", 1.0) for m in names[:5]] * 2
    tables = made_up(spark, tmp_path, readings, [(m, None, "Hall") for m in names])
    got = sensors.shared_cause_failures(spark, tables).collect()
    assert [tuple(r) for r in got] == [("Hall", DAY + dt.timedelta(minutes=90), 10, 5, pytest.approx(0.125))]


def test_steps_before_a_failure_worked_out_by_hand(spark, tmp_path):
    readings = [("a", 21, "OK", 50.0), ("a", 20, "ALERT", 80.0), ("a", 30, "FAILURE", 99.0), ("a", 31, "OK", 10.0)]
    got = sensors.readings_before_failure(spark, made_up(spark, tmp_path, readings, [("a", None, None)])).collect()
    assert {r.steps_before: (r.readings, r.temperature_load) for r in got} == {0: (1, 0.5), 1: (1, 0.8), None: (1, 0.1)}


def level_shift(readings, least=10):
    """The best split of (time, temperature) rows, trying every one."""
    best = None
    mean = lambda v: math.fsum(v) / len(v)
    error = lambda v: math.fsum((x - mean(v)) ** 2 for x in v)
    values = [x for _, x in readings]
    for t in sorted({t for t, _ in readings}):
        before, after = [x for at, x in readings if at < t], [x for at, x in readings if at >= t]
        if min(len(before), len(after)) >= least:
            found = error(before) + error(after)
            if best is None or found < best[0] * (1 - 1e-9):
                best = (found, t, mean(before), mean(after))
    if best is None or min(values) == max(values):
        return None
    return (len(values), *best[1:], 1 - best[0] / error(values))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_level_shifts_equal_trying_every_split(spark, folder):
    own = defaultdict(list)
    for r in T.silver(spark, tables_dir(folder)).where("status = 'OK'").collect():
        if r.temperature is not None and math.isfinite(r.temperature):
            own[r.machine_id].append((r.timestamp, r.temperature))
    expected = {m: shift for m, readings in own.items() if (shift := level_shift(readings))}
    got = {r.machine_id: tuple(r)[1:] for r in sensors.temperature_level_shifts(spark, tables_dir(folder), slice_rows=5).collect()}
    assert got.keys() == expected.keys() and got
    for machine, (n, at, *numbers) in expected.items():
        assert got[machine][:2] == (n, at) and got[machine][2:] == pytest.approx(numbers, rel=1e-7, abs=1e-9)


def test_level_shift_worked_out_by_hand(spark, tmp_path):
    readings = [("a", i, "OK", 60.0 if i < 12 else 1e9) for i in range(30)] + [("b", i, "OK", 5.0) for i in range(30)]
    got = sensors.temperature_level_shifts(spark, made_up(spark, tmp_path, readings)).collect()
    assert [tuple(r) for r in got] == [("a", 30, DAY + dt.timedelta(minutes=12), pytest.approx(60.0), pytest.approx(1e9), pytest.approx(1.0))]

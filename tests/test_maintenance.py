"""Maintenance reports against reference SQL and plain Python, with results worked out by hand."""

import datetime as dt
from collections import defaultdict

import pytest

from millstream.plans import maintenance, timeseries
from millstream.plans import tables as T
from millstream.schemas import MACHINE_SCHEMA, SILVER_SCHEMA
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]
DAY = dt.datetime(2024, 5, 1)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["machine_energy_use", "alert_usefulness"])
def test_equal_to_reference_sql(spark, name, folder):
    tables = tables_dir(folder)
    assert_matches_sql(getattr(maintenance, name)(spark, tables, slice_rows=3 if folder == "odd" else 200_000), name, tables)


def made_up(spark, folder, readings, types=()):
    """Tables holding readings of (machine, hours since DAY, status, energy, units, event id), made up for the test."""
    rows = [
        (e, m, DAY + h * HOUR, None, None, kw, status, units, status == "FAILURE", DAY, 2024, 5, 1, 0) for m, h, status, kw, units, e in readings
    ]
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(f"{folder}/silver_events.parquet")
    spark.createDataFrame([(m, t, *[None] * 7) for m, t in types], MACHINE_SCHEMA).write.parquet(f"{folder}/machines.parquet")
    return str(folder)


def test_energy_worked_out_by_hand(spark, tmp_path):
    readings = [("a", 23.5, "OK", 6.0, 2, "1"), ("a", 24 + 1 / 6, "OK", 3.0, None, "2"), ("b", 1, "OK", 5.0, 1, "3"), ("b", 2, "OK", float("nan"), 1, "4")]
    readings += [("c", 0, "OK", 2.0, 1, "5"), ("c", 0, "OK", 4.0, 1, "6"), ("c", 9, "OK", 1.0, 1, "7")]
    got = {(r.machine_id, r.event_date.day): tuple(r)[2:] for r in maintenance.machine_energy_use(spark, made_up(spark, tmp_path, readings)).collect()}
    assert set(got) == {("a", 1), ("a", 2), ("c", 1)}
    assert got["a", 1] == pytest.approx((0.5, 3.0, 2, 1.5))
    assert got["a", 2][:3] == pytest.approx((1 / 6, 1.0, 0)) and got["a", 2][3] is None
    assert got["c", 1] == pytest.approx((1.0, 3.0, 3, 1.0))


def survival(rows, types):
    """The product-limit estimate by following each machine's readings one by one."""
    machines = defaultdict(list)
    for r in rows:
        machines[r.machine_id].append((r.timestamp, r.event_id is None, r.event_id or "", r.status))
    ages = defaultdict(list)
    for machine, own in machines.items():
        own.sort()
        start = None
        for t, _, _, status in own:
            if status == "OK" and start is None:
                start = t
            elif status == "FAILURE" and start is not None:
                ages[types.get(machine)].append(((t - start) // HOUR, True))
                start = None
        if start is not None:
            ages[types.get(machine)].append(((own[-1][0] - start) // HOUR, False))
    found = {}
    for kind, runs in ages.items():
        share = 1.0
        for age in range(max(runs)[0] + 1):
            at_risk, failed = sum(a >= age for a, _ in runs), sum(a == age and f for a, f in runs)
            share *= 1 - failed / at_risk
            found[kind, age] = (at_risk, failed, share)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_survival_equals_plain_python(spark, folder):
    tables = tables_dir(folder)
    rows = T.silver(spark, tables).where("status IN ('OK', 'ALERT', 'FAILURE')").collect()
    expected = survival(rows, {r.machine_id: r.type for r in T.machines(spark, tables).collect()})
    got = {(r.type, r.age_hours): tuple(r)[2:] for r in maintenance.failure_free_survival(spark, tables, slice_rows=50).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-12) for k in got)


def test_survival_worked_out_by_hand(spark, tmp_path):
    readings = [("a", 0, "OK", 1.0, 1, "1"), ("a", 2.5, "FAILURE", 1.0, 0, "2"), ("a", 3, "ALERT", 1.0, 0, "3"), ("a", 4, "OK", 1.0, 1, "4"), ("a", 5, "ALERT", 1.0, 0, "5")]
    got = maintenance.failure_free_survival(spark, made_up(spark, tmp_path, readings, [("a", "press")])).orderBy("age_hours").collect()
    assert [tuple(r) for r in got] == [("press", 0, 2, 0, 1.0), ("press", 1, 2, 0, 1.0), ("press", 2, 1, 1, 0.0)]


def test_tied_last_failures_have_no_recovery(spark, tmp_path):
    readings = [("a", 0, "OK", 1.0, 1, "1"), ("a", 1, "FAILURE", 1.0, 0, None), ("a", 1, "FAILURE", 1.0, 0, None)]
    got = timeseries.failure_episodes(spark, made_up(spark, tmp_path, readings)).collect()
    assert [(r.events, r.recovered_ts) for r in got] == [(2, None)]

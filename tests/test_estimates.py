"""Estimates and iterative analyses against exact, plain-Python computations."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from millstream.plans import reports, timeseries
from millstream.plans import tables as T
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _usable(x):
    return x is not None and not math.isnan(x)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_within_one_percent_of_rank(spark, folder):
    tables = tables_dir(folder)
    groups = collections.defaultdict(list)
    for r in T.silver(spark, tables).select("machine_id", F.to_date("timestamp").alias("d"), "temperature").collect():
        if _usable(r.temperature):
            groups[(r.machine_id, r.d)].append(r.temperature)
    out = {(r.machine_id, r.event_date): r for r in reports.approx_sensor_quantiles(spark, tables).collect()}
    assert set(out) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = out[key]
        assert row["values"] == n
        for q, col in [(0.5, "p50_temperature"), (0.95, "p95_temperature"), (0.99, "p99_temperature")]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sampled_averages_stay_near_the_full_means(spark, medium):
    sample = reports.sampled_fleet_averages(spark, medium, seed=11).collect()
    silver = T.silver(spark, medium)
    total = silver.count()
    sampled = sum(r.sampled_events for r in sample)
    sd = math.sqrt(total * 0.01 * 0.99)
    assert abs(sampled - 0.01 * total) <= 5 * sd
    assert all(r.sampled_events > 0 for r in sample)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ewma_matches_the_recurrence(spark, folder):
    tables = tables_dir(folder)
    rows = [r for r in T.silver(spark, tables).collect() if _usable(r.temperature)]
    by_machine = collections.defaultdict(list)
    for r in rows:
        by_machine[r.machine_id].append(r)
    expected = {}
    for machine, readings in by_machine.items():
        readings.sort(key=lambda r: (r.timestamp, r.event_id is None, r.event_id or "", r.temperature))
        s = None
        for r in readings:
            s = r.temperature if s is None else 0.2 * r.temperature + 0.8 * s
            expected.setdefault((r.event_id, machine, r.timestamp, r.temperature), []).append(s)
    got = collections.defaultdict(list)
    for r in timeseries.ewma_temperature(spark, tables, slice_rows=2).collect():
        got[(r.event_id, r.machine_id, r.timestamp, r.temperature)].append(r.ewma_temperature)
    assert set(got) == set(expected)
    for key, values in expected.items():
        for a, b in zip(sorted(values), sorted(got[key])):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_robust_baseline_matches_plain_iteration(spark, folder):
    tables = tables_dir(folder)
    values = collections.defaultdict(list)
    for r in T.silver(spark, tables).collect():
        if r.status == "OK" and _usable(r.temperature):
            values[r.machine_id].append(r.temperature)
    expected = {}
    for machine, kept in values.items():
        passes = 0
        while True:
            passes += 1
            mean = sum(kept) / len(kept)
            sd = math.sqrt(sum((v - mean) ** 2 for v in kept) / len(kept))
            keep = [v for v in kept if not abs(v - mean) > 3 * sd]
            if len(keep) == len(kept):
                break
            kept = keep
        expected[machine] = (mean, sd, len(kept), len(values[machine]) - len(kept), passes)
    got = {r.machine_id: r for r in timeseries.robust_sensor_baseline(spark, tables).collect()}
    assert set(got) == set(expected)
    for machine, (mean, sd, kept, removed, passes) in expected.items():
        r = got[machine]
        assert (r.kept, r.removed, r.passes) == (kept, removed, passes)
        assert abs(r.baseline_mean - mean) <= 1e-9 * abs(mean)
        assert abs(r.baseline_sd - sd) <= 1e-6 * max(sd, 1e-9)

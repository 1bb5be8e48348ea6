"""Physical plans: partition pruning, pushed filters, broadcasts, no Python in reports."""

import contextlib
import datetime as dt
import io

import pytest

from millstream.operators.cleaning import lookback_filter, time_range_filter
from millstream.plans import machines, reports, timeseries
from millstream.plans import tables as T
from millstream.schemas import BRONZE_SCHEMA, PARTS
from millstream.sources.tables import read_table, write_table
from tests.conftest import tables_dir

UTC = dt.timezone.utc
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def partitioned_bronze(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bronze") / "t")
    write_table(T.bronze(spark, tables_dir("sf0.001")), path, parts=PARTS)
    return read_table(spark, path, BRONZE_SCHEMA)


def test_refresh_windows_prune_hour_partitions(partitioned_bronze):
    as_of = dt.datetime(2025, 1, 1, 16, 30, tzinfo=UTC)
    for window in (
        lookback_filter(partitioned_bronze, as_of, 1, partitioned=True),
        time_range_filter(partitioned_bronze, as_of, 1, partitioned=True),
    ):
        text = plan(window)
        assert "PartitionFilters: [" in text and "year" in text.split("PartitionFilters: [")[1].split("]")[0]
        assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_catalogue_join_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan(machines.readings_with_machines(spark, small))
    assert "BroadcastHashJoin" in plan(reports.location_hour_kpis(spark, small))


def test_reports_read_only_the_columns_they_use(spark, small):
    text = plan(reports.fleet_hour_summary(spark, small))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "processed_at" not in schema and "is_failure" not in schema and "event_id" not in schema


@pytest.mark.parametrize(
    "query",
    [
        reports.gold_full_recompute,
        reports.machine_day_kpis,
        reports.exact_sensor_quantiles,
        machines.derived_status,
        timeseries.status_transitions,
        timeseries.failure_episodes,
        timeseries.rolling_hour_averages,
    ],
)
def test_reports_stay_in_the_jvm(spark, small, query):
    text = plan(query(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_deduplication_is_an_aggregate_not_a_window(spark, small):
    from millstream.operators.cleaning import to_silver

    text = plan(to_silver(T.bronze(spark, small), dt.datetime(2025, 1, 1, tzinfo=UTC)))
    assert "HashAggregate" in text or "SortAggregate" in text or "ObjectHashAggregate" in text
    assert "Window " not in text

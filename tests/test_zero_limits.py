"""Zero or missing limits never stop a query (divisions by zero give null)."""

import shutil

import pytest
from pyspark.sql import functions as F

from millstream.plans import machines, models
from millstream.plans import tables as T
from tests.conftest import tables_dir

TABLES = ["silver_events", "gold_kpis", "bronze_events", "machine_messages"]


@pytest.fixture(scope="module")
def zero_limit_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("zero-limits")
    source = tables_dir("sf0.001")
    for name in TABLES:
        shutil.copy(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    catalogue = T.machines(spark, source)
    # A made-up catalogue where the first machines have zero limits.
    zeroed = catalogue.withColumns(
        {c: F.when(F.col("machine_id") <= "MCH-0005", F.lit(0.0)).otherwise(F.col(c))
         for c in ["max_temperature", "max_vibration", "max_energy_kw"]}
    )
    zeroed.toPandas().to_parquet(folder / "machines.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        machines.limit_breaches,
        machines.derived_status,
        machines.clamp_readings,
        models.machine_profile_clusters,
        models.failure_risk_model,
        models.failure_threshold_fit,
        models.status_classifier,
    ],
)
def test_queries_survive_zero_limits(spark, zero_limit_tables, query):
    assert query(spark, zero_limit_tables).count() >= 0

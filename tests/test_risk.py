"""The status board with risks: nothing after its moment counts, and the model beats a constant guess."""

import pytest
from pyspark.sql import functions as F

from millstream.plans import machines, models, risk
from millstream.plans import tables as T
from tests.compare import assert_frames_close, assert_matches_sql
from tests.conftest import tables_dir


def moment():
    return F.lit(machines.SILENCE_AS_OF).cast("timestamp")


def test_model_beats_a_constant_guess(spark, medium):
    hours = risk.machine_hours(T.silver(spark, medium), T.machines(spark, medium), machines.SILENCE_AS_OF)
    errors = risk.risk_errors(hours)
    assert errors.model < errors.constant


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_rows_change_nothing(spark, folder, tmp_path):
    tables, at = tables_dir(folder), moment()
    board = risk.machine_health_board_risk(spark, tables)
    for r in board.collect():
        assert (r.failure_probability is None) == (r.last_seen is None)
        assert r.failure_probability is None or 0 <= r.failure_probability <= 1
    silver = T.silver(spark, tables)
    late = silver.where(F.col("timestamp") <= at).limit(50).withColumns({"timestamp": at + F.expr("INTERVAL 1 SECOND"), "status": F.lit("FAILURE")})
    silver.where(F.col("timestamp") <= at).unionByName(late).write.parquet(f"{tmp_path}/silver_events.parquet")
    gold = T.gold(spark, tables)
    gold.unionByName(gold.withColumns({"year": F.lit(2025), "month": F.lit(1), "day": F.lit(1), "hour": F.lit(16), "efficiency": F.lit(-1.0)})).write.parquet(
        f"{tmp_path}/gold_kpis.parquet"
    )
    T.machines(spark, tables).write.parquet(f"{tmp_path}/machines.parquet")
    assert_frames_close(risk.machine_health_board_risk(spark, str(tmp_path)), board, rel=1e-6)


def test_hours_worked_out_by_hand(spark, small):
    silver = T.silver(spark, small).limit(1).drop("machine_id", "timestamp", "status")
    # Readings made up for the test: hours before the board's moment, and status.
    made_up = spark.createDataFrame([(0.0, "OK"), (1.5, "FAILURE"), (3.0, "ALERT")], "h double, status string")
    rows = silver.crossJoin(made_up).select("*", F.lit("made-up").alias("machine_id"), F.timestamp_micros((F.unix_micros(moment()) - F.col("h") * 3_600_000_000).cast("long")).alias("timestamp"))
    got = risk.machine_hours(rows, T.machines(spark, small), machines.SILENCE_AS_OF).orderBy("age").collect()
    assert [(r.age, r.failure_share, r.alert_share, r.failed) for r in got] == [(0, 0, 0, None), (1, 1, 0, 0), (2, 0, 0, 1), (3, 0, 1, 0)]
    assert got[0].day_failure_share == pytest.approx(1 / 3)


@pytest.mark.parametrize("blocks", [1, 7, 100_000])
def test_threshold_does_not_depend_on_the_blocks(spark, small, blocks):
    assert_matches_sql(models.failure_threshold_fit(spark, small, blocks), "failure_threshold_fit", small)

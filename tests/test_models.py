"""Learned models: shapes, value ranges and held-out quality."""

from pyspark.sql import functions as F

from millstream.plans import models
from millstream.plans import tables as T


def test_status_classifier_beats_the_majority_class(spark, medium):
    out = models.status_classifier(spark, medium)
    test = out.where("held_out")
    n = test.count()
    assert n > 0
    accuracy = test.where(F.col("status") == F.col("predicted_status")).count() / n
    majority = test.groupBy("status").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority


def test_risk_probabilities_are_probabilities(spark, medium):
    out = models.failure_risk_model(spark, medium)
    lo, hi = out.agg(F.min("failure_probability"), F.max("failure_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert out.count() == T.gold(spark, medium).distinct().count()


def test_clusters_cover_profiled_machines(spark, medium):
    out = models.machine_profile_clusters(spark, medium, clusters=3)
    assert out.select("machine_id").distinct().count() == out.count()
    assert set(r.cluster for r in out.collect()) <= {0, 1, 2}


def test_anomaly_scores_rank_extreme_readings_first(spark, medium):
    out = models.reading_anomaly_model(spark, medium)
    assert out.where(F.col("anomaly_score") < 0).count() == 0
    top = out.orderBy(F.desc("anomaly_score")).first()
    typical = out.approxQuantile("anomaly_score", [0.5], 0.01)[0]
    assert top.anomaly_score > 3 * typical


def test_energy_forecast_extends_each_machine(spark, medium):
    out = models.energy_forecast(spark, medium, horizon=3)
    per_machine = out.groupBy("machine_id").count().collect()
    assert per_machine and all(r["count"] == 3 for r in per_machine)

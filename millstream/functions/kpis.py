"""The hourly KPI aggregates shared by gold and the KPI reports.

* ``avg_temperature``, ``avg_vibration``, ``avg_energy_kw``: unweighted means of
  non-null readings (NaN when any reading is NaN, null when none).
* ``total_production_count``: sum of non-null counts, null when none.
* ``failures``, ``alerts``, ``ok_events``: rows whose status is exactly
  ``FAILURE``, ``ALERT`` or ``OK``; other spellings and nulls count in none.
* ``efficiency``: ``total_production_count / (failures + alerts + 1)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.schemas import STATUS_ALERT, STATUS_FAILURE, STATUS_OK


def sensor_averages() -> list[Column]:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("vibration").alias("avg_vibration"),
        F.avg("energy_kw").alias("avg_energy_kw"),
    ]


def production_total() -> Column:
    return F.sum(F.col("production_count").cast("bigint")).alias("total_production_count")


def status_count(status: str) -> Column:
    return F.count_if(F.col("status") == F.lit(status))


def status_counts() -> list[Column]:
    return [
        status_count(STATUS_FAILURE).alias("failures"),
        status_count(STATUS_ALERT).alias("alerts"),
        status_count(STATUS_OK).alias("ok_events"),
    ]


def kpi_aggregates() -> list[Column]:
    """All KPI aggregates but efficiency, for one ``agg`` call."""
    return [*sensor_averages(), production_total(), *status_counts()]


def efficiency() -> Column:
    return (
        F.col("total_production_count").cast("double")
        / (F.col("failures") + F.col("alerts") + F.lit(1))
    ).alias("efficiency")


def with_efficiency(df: DataFrame) -> DataFrame:
    return df.withColumn("efficiency", efficiency())

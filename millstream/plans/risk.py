"""The machine status board with each machine's probability of failing in the next hour.

Time is cut into hours that end at the board's moment. At the end of each hour, a machine's last
hour and last day describe it, and whether it fails in the hour after is what the model learns.
So nothing after the board's moment plays a part.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.functions.messages import parts_hour_start
from millstream.plans import tables as T
from millstream.plans.machines import SILENCE_AS_OF, health_board
from millstream.plans.maintenance import HOUR_US
from millstream.plans.sensors import LIMITS, finite
from millstream.schemas import STATUS_ALERT, STATUS_FAILURE

LOG = logging.getLogger("millstream")

#: Hours before the board's moment that the model learns from, at most.
HISTORY_HOURS = 28 * 24
#: Share of the hours, the latest ones, on which the model is judged.
JUDGED_SHARE = 0.25
LOADS = [f"{sensor}_load" for sensor in LIMITS]
FEATURES = [*LOADS, "readings", "alert_share", "failure_share", "day_readings", "day_alert_share", "day_failure_share"]


@dataclass
class RiskErrors:
    """Mean squared errors of the probabilities on hours later than those learned from; None without such hours."""

    model: float | None
    constant: float | None


def machine_hours(silver: DataFrame, machines: DataFrame, as_of: datetime, history_hours: int = HISTORY_HOURS) -> DataFrame:
    """What is known of each machine ``age`` hours before ``as_of``, and whether it ``failed`` in the hour after.

    ``failed`` is null at age 0. Silent hours since a machine's first reading are included.
    """
    behind = F.lit(as_of).cast("timestamp")
    age = F.floor((F.unix_micros(behind) - F.unix_micros("timestamp")) / F.lit(HOUR_US)).cast("int")
    # Readings older than the history still tell that a machine exists.
    rows = silver.where(F.col("timestamp") <= behind).withColumn("age", F.least(age, F.lit(history_hours)))
    rows = rows.join(machines.select("machine_id", *LIMITS.values()), "machine_id", "left")

    def load(sensor: str, limit: str) -> Column:
        # The producer's readings end at 1.3 times a limit; ten times keeps absurd ones from ruling the model.
        known = finite(F.col(sensor)) & (F.col(limit) > 0)
        return F.avg(F.when(known, F.greatest(F.lit(0.0), F.least(F.lit(10.0), F.try_divide(sensor, limit)))))

    own = rows.groupBy("machine_id", "age").agg(
        F.count("*").cast("double").alias("n"),
        F.count_if(F.col("status") == STATUS_ALERT).cast("double").alias("alerts"),
        F.count_if(F.col("status") == STATUS_FAILURE).cast("double").alias("failures"),
        *[load(sensor, limit).alias(name) for name, (sensor, limit) in zip(LOADS, LIMITS.items())],
    )
    every = own.groupBy("machine_id").agg(F.max("age").alias("oldest")).select("machine_id", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    hours = every.join(own, ["machine_id", "age"], "left").na.fill(0.0)
    # A machine has one row for each hour of the history here.
    by_age = Window.partitionBy("machine_id").orderBy("age")
    day = by_age.rangeBetween(0, 23)
    shares = {}
    for prefix, total in (("", F.col), ("day_", lambda c: F.sum(c).over(day))):
        shares[f"{prefix}readings"] = F.log1p(total("n"))
        shares[f"{prefix}alert_share"] = F.coalesce(F.try_divide(total("alerts"), total("n")), F.lit(0.0))
        shares[f"{prefix}failure_share"] = F.coalesce(F.try_divide(total("failures"), total("n")), F.lit(0.0))
    failed = (F.lag("failures").over(by_age) > 0).cast("double")
    return hours.withColumns({**shares, "failed": failed}).select("machine_id", "age", *FEATURES, "failed")


def _scored(learned: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` with the ``failure_probability`` that a logistic regression learns from ``learned``."""
    known = learned.agg(F.min("failed"), F.max("failed"), F.avg("failed")).first()
    if known[0] is None or known[0] == known[1]:
        # Nothing to tell apart: all hours alike, or none at all.
        return scored.withColumn("failure_probability", F.lit(0.5 if known[2] is None else float(known[2])))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="failed", regParam=0.001)]
    chance = vector_to_array("probability")[1].alias("failure_probability")
    return Pipeline(stages=steps).fit(learned).transform(scored).select(*scored.columns, chance)


def risk_errors(hours: DataFrame) -> RiskErrors:
    """Learn from the earlier of the :func:`machine_hours` and judge on the later ones.

    The constant guess is the share of earlier hours that a failure followed.
    """
    past = hours.where("failed IS NOT NULL")
    judged = int((past.agg(F.max("age")).first()[0] or 0) * JUDGED_SHARE)
    earlier, later = past.where(F.col("age") > judged), past.where(F.col("age") <= judged)
    usual = earlier.agg(F.avg("failed")).first()[0]
    if usual is None:
        return RiskErrors(None, None)
    error, guess = (F.avg(F.pow(p - F.col("failed"), F.lit(2.0))) for p in (F.col("failure_probability"), F.lit(usual)))
    return RiskErrors(*_scored(earlier, later).agg(error, guess).first())


def machine_health_board_risk(spark: SparkSession, tables: str, as_of: datetime = SILENCE_AS_OF, log=LOG.info) -> DataFrame:
    """The status board at ``as_of`` with ``failure_probability``, null for machines without readings.

    Only readings up to ``as_of`` and gold hours that ended by then count. The model's error on
    held-out later hours is logged beside that of a constant guess.
    """
    at = F.lit(as_of).cast("timestamp")
    silver, machines = T.silver(spark, tables).where(F.col("timestamp") <= at), T.machines(spark, tables)
    gold = T.gold(spark, tables).where(parts_hour_start() + F.expr("INTERVAL 1 HOUR") <= at)
    hours = machine_hours(silver, machines, as_of).persist()
    try:
        errors = risk_errors(hours)
        log(f"failure risk: squared error {errors.model} on later hours, {errors.constant} for a constant guess")
        chances = _scored(hours.where("failed IS NOT NULL"), hours.where("age = 0")).select("machine_id", "failure_probability")
    finally:
        hours.unpersist()
    return health_board(silver, gold, machines, as_of).join(chances, "machine_id", "left")

"""Learned views of machine behaviour: thresholds, clusters, risk, anomalies, forecasts.

Models are fitted with Spark ML or with closed-form statistics from
distributed aggregations; scoring runs as column expressions in every task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.messages import parts_hour_start
from millstream.functions.rules import usable
from millstream.operators.enrich import catalogue_side
from millstream.operators.running import running_sums
from millstream.plans import tables as T
from millstream.schemas import STATUS_ALERT, STATUS_FAILURE, STATUS_OK


def failure_threshold_fit(spark: SparkSession, tables: str, blocks: int = 1000) -> DataFrame:
    """Per machine type, the temperature-to-limit ratio above which readings are best called failures.

    Accuracy of "FAILURE exactly when ratio > t" is evaluated at every
    observed ratio with running sums over one row per distinct ratio, which
    are divided into ``blocks`` ranges per unit, so no task sorts a whole type.
    """
    rows = (
        T.silver(spark, tables)
        .join(catalogue_side(T.machines(spark, tables), ["type", "max_temperature"]), "machine_id")
        .where(
            F.col("type").isNotNull()
            & (F.col("max_temperature") > 0)
            & usable(F.col("temperature"))
            & F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE)
        )
        .select(
            "type",
            (F.col("temperature") / F.col("max_temperature")).alias("ratio"),
            (F.col("status") == F.lit(STATUS_FAILURE)).alias("fail"),
        )
    )
    per_ratio = rows.groupBy("type", "ratio").agg(
        F.count_if("fail").alias("f"), F.count_if(~F.col("fail")).alias("o")
    )
    totals = per_ratio.groupBy("type").agg(F.sum("f").alias("fails"), (F.sum("f") + F.sum("o")).alias("events"))
    in_blocks = per_ratio.withColumn("block", F.floor(F.col("ratio") * blocks))
    scored = running_sums(in_blocks, ["type"], "block", "ratio", ["f", "o"]).join(totals, "type").select(
        "type", "ratio", (F.col("o_upto") + F.col("fails") - F.col("f_upto")).alias("correct"), "events"
    )
    best = scored.groupBy("type").agg(
        F.max(F.struct("correct", (-F.col("ratio")).alias("neg_ratio"), "events")).alias("b")
    )
    return best.select(
        "type",
        F.col("b.events").cast("bigint").alias("events"),
        (-F.col("b.neg_ratio")).alias("threshold_ratio"),
        (F.col("b.correct") / F.col("b.events")).alias("accuracy"),
    )


def _machine_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalogued machine with limits: mean load against limits and alert/failure rates."""
    limits = ["max_temperature", "max_vibration", "max_energy_kw"]
    rows = T.silver(spark, tables).join(catalogue_side(T.machines(spark, tables), limits), "machine_id")
    rows = rows.where(F.greatest(*[F.col(c).isNull() for c in limits]) == F.lit(False))

    def load(reading: str, limit: str) -> F.Column:
        return F.avg(F.when(usable(F.col(reading)), F.try_divide(F.col(reading), F.col(limit))))

    return rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("events"),
        load("temperature", "max_temperature").alias("temperature_load"),
        load("vibration", "max_vibration").alias("vibration_load"),
        load("energy_kw", "max_energy_kw").alias("energy_load"),
        (F.count_if(F.col("status") == F.lit(STATUS_ALERT)) / F.count(F.lit(1))).alias("alert_rate"),
        (F.count_if(F.col("status") == F.lit(STATUS_FAILURE)) / F.count(F.lit(1))).alias("failure_rate"),
    ).na.fill(0.0)


PROFILE_FEATURES = ["temperature_load", "vibration_load", "energy_load", "alert_rate", "failure_rate"]


def machine_profile_clusters(
    spark: SparkSession, tables: str, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Group machines that behave alike: k-means on standardised operating profiles.

    Profiles are one row per machine (mean load relative to each limit, alert
    and failure rates); machines without known limits are left out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = _machine_profiles(spark, tables).cache()
    k = max(1, min(clusters, profiles.count()))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "machine_id", F.col("cluster").cast("int"), "events", *PROFILE_FEATURES
    )


def _hour_start_of_parts() -> F.Column:
    return parts_hour_start()


RISK_FEATURES = [
    "temperature_load",
    "vibration_load",
    "energy_load",
    "failures",
    "alerts",
    "ok_events",
    "prior_failures",
]


def _risk_frame(spark: SparkSession, tables: str) -> DataFrame:
    gold = T.gold(spark, tables).distinct().withColumn("hour_start", _hour_start_of_parts())
    limits = catalogue_side(
        T.machines(spark, tables), ["max_temperature", "max_vibration", "max_energy_kw"]
    )
    hours = gold.join(limits, "machine_id", "left").select(
        "machine_id",
        "hour_start",
        F.coalesce(F.try_divide("avg_temperature", "max_temperature"), F.lit(0.0)).alias("temperature_load"),
        F.coalesce(F.try_divide("avg_vibration", "max_vibration"), F.lit(0.0)).alias("vibration_load"),
        F.coalesce(F.try_divide("avg_energy_kw", "max_energy_kw"), F.lit(0.0)).alias("energy_load"),
        F.col("failures").cast("double").alias("failures"),
        F.col("alerts").cast("double").alias("alerts"),
        F.col("ok_events").cast("double").alias("ok_events"),
    ).na.fill(0.0, ["temperature_load", "vibration_load", "energy_load"])
    hours = hours.withColumn(
        "temperature_load", F.when(F.isnan("temperature_load"), 0.0).otherwise(F.col("temperature_load"))
    ).withColumn(
        "vibration_load", F.when(F.isnan("vibration_load"), 0.0).otherwise(F.col("vibration_load"))
    ).withColumn("energy_load", F.when(F.isnan("energy_load"), 0.0).otherwise(F.col("energy_load")))
    nxt = hours.select(
        "machine_id",
        (F.col("hour_start") - F.expr("INTERVAL 1 HOURS")).alias("hour_start"),
        F.col("failures").alias("next_failures"),
    )
    prior = hours.select(
        "machine_id",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOURS")).alias("hour_start"),
        F.col("failures").alias("prior_failures"),
    )
    framed = hours.join(nxt, ["machine_id", "hour_start"], "left").join(
        prior, ["machine_id", "hour_start"], "left"
    )
    return framed.na.fill(0.0, ["prior_failures"]).withColumn(
        "label", F.when(F.col("next_failures").isNotNull(), (F.col("next_failures") > 0).cast("double"))
    )


def failure_risk_model(spark: SparkSession, tables: str, seed: int = 7) -> DataFrame:
    """Per machine and hour, the modelled probability of a FAILURE reading in the next hour.

    Features come from the hour's KPIs relative to the machine's limits and
    the previous hour's failures. A logistic regression is fitted on the
    machine-hours whose next hour is known; every machine-hour is scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    frame = _risk_frame(spark, tables).cache()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(frame.where(F.col("label").isNotNull()))
    scored = model.transform(frame)
    return scored.select(
        "machine_id",
        "hour_start",
        vector_to_array("probability").getItem(1).alias("failure_probability"),
        F.col("label").cast("boolean").alias("failed_next_hour"),
    )


def reading_anomaly_model(spark: SparkSession, tables: str, ridge: float = 1e-6) -> DataFrame:
    """Score each reading by its Mahalanobis distance from its machine's joint behaviour.

    Per machine, the mean and covariance of (temperature, vibration, energy)
    come from one aggregation over usable readings; the 3x3 inverse is
    written out in closed form, so scoring is plain column arithmetic. A
    small ridge keeps degenerate covariances invertible.
    """
    cols = ["temperature", "vibration", "energy_kw"]
    silver = T.silver(spark, tables)
    ok = F.lit(True)
    for c in cols:
        ok = ok & usable(F.col(c))
    rows = silver.where(ok).select("event_id", "machine_id", "timestamp", *cols)
    pairs = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]
    stats = rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    scale = (F.col("c00") + F.col("c11") + F.col("c22")) / 3 * F.lit(ridge) + F.lit(1e-12)
    a, b, c = F.col("c00") + scale, F.col("c01"), F.col("c02")
    d, e, f = F.col("c11") + scale, F.col("c12"), F.col("c22") + scale
    det = a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d)
    inv = {
        "i00": (d * f - e * e) / det,
        "i01": (c * e - b * f) / det,
        "i02": (b * e - c * d) / det,
        "i11": (a * f - c * c) / det,
        "i12": (b * c - a * e) / det,
        "i22": (a * d - b * b) / det,
    }
    model = stats.select("machine_id", "n", "m0", "m1", "m2", *[v.alias(k) for k, v in inv.items()])
    x = [F.col(c) - F.col(f"m{i}") for i, c in enumerate(cols)]
    q = (
        F.col("i00") * x[0] * x[0]
        + F.col("i11") * x[1] * x[1]
        + F.col("i22") * x[2] * x[2]
        + F.lit(2.0) * (F.col("i01") * x[0] * x[1] + F.col("i02") * x[0] * x[2] + F.col("i12") * x[1] * x[2])
    )
    return rows.join(model, "machine_id").select(
        "event_id",
        "machine_id",
        "timestamp",
        *cols,
        F.sqrt(F.greatest(q, F.lit(0.0))).alias("anomaly_score"),
        F.col("n").alias("machine_readings"),
    )


FORECAST_HOURS = 3


def energy_forecast(
    spark: SparkSession, tables: str, horizon: int = FORECAST_HOURS
) -> DataFrame:
    """Forecast each machine's hourly mean energy draw for the next ``horizon`` hours.

    A least-squares trend over all of the machine's hours in gold (from five
    sums, one aggregation) is extended past its latest hour;
    with fewer than three hours of history the forecast is their mean.
    """
    gold = T.gold(spark, tables).where(usable(F.col("avg_energy_kw")))
    hours = gold.select(
        "machine_id",
        (F.unix_seconds(_hour_start_of_parts()) / F.lit(3600.0)).alias("t"),
        F.col("avg_energy_kw").alias("y"),
    )
    last = hours.groupBy("machine_id").agg(F.max("t").alias("t_last"))
    x = F.col("t") - F.col("t_last")
    fit = hours.join(last, "machine_id").groupBy("machine_id", "t_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * F.col("y")).alias("sxy"),
    )
    n, sx, sy, sxx, sxy = (F.col(c) for c in ["n", "sx", "sy", "sxx", "sxy"])
    denominator = n * sxx - sx * sx
    slope = F.when((n >= 3) & (denominator != 0), (n * sxy - sx * sy) / denominator).otherwise(0.0)
    intercept = (sy - slope * sx) / n
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = fit.select("machine_id", "t_last", "n", slope.alias("slope"), intercept.alias("intercept"), steps)
    return out.select(
        "machine_id",
        F.timestamp_seconds(((F.col("t_last") + F.col("step")) * 3600).cast("bigint")).alias(
            "forecast_hour_start"
        ),
        F.col("step").cast("int").alias("hours_ahead"),
        (F.col("intercept") + F.col("slope") * F.col("step")).alias("forecast_avg_energy_kw"),
        F.col("n").alias("history_hours"),
        F.col("slope").alias("trend_per_hour"),
    )


CLASSIFIER_FEATURES = [
    "temperature_ratio",
    "vibration_ratio",
    "energy_ratio",
    "temperature",
    "vibration",
    "energy_kw",
]
STATUSES = [STATUS_OK, STATUS_ALERT, STATUS_FAILURE]


def status_classifier(
    spark: SparkSession, tables: str, test_share: float = 0.2, max_depth: int = 6
) -> DataFrame:
    """Learn the reported status from readings and limits, random misses included.

    A decision tree is trained on readings of known machines with usable
    values and an exact status; a deterministic hash of the event id holds
    out ``test_share`` of them. Every reading is returned with its predicted
    status and whether it was held out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    limits = ["max_temperature", "max_vibration", "max_energy_kw"]
    rows = T.silver(spark, tables).join(catalogue_side(T.machines(spark, tables), limits), "machine_id")
    ok = F.col("status").isin(*STATUSES)
    for c in ["temperature", "vibration", "energy_kw", *limits]:
        ok = ok & usable(F.col(c))
    for c in limits:
        ok = ok & (F.col(c) > 0)
    rows = rows.where(ok).select(
        "event_id",
        "machine_id",
        "timestamp",
        "status",
        "temperature",
        "vibration",
        "energy_kw",
        (F.col("temperature") / F.col("max_temperature")).alias("temperature_ratio"),
        (F.col("vibration") / F.col("max_vibration")).alias("vibration_ratio"),
        (F.col("energy_kw") / F.col("max_energy_kw")).alias("energy_ratio"),
        F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status")).cast("double").alias("label"),
    ).withColumn("label", F.col("label") - 1)
    held_out = (F.abs(F.xxhash64("event_id", "machine_id", "timestamp")) % 1000) < int(test_share * 1000)
    rows = rows.withColumn("held_out", held_out).cache()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features"),
            DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=7),
        ]
    )
    model = pipeline.fit(rows.where(~F.col("held_out")))
    names = F.array(*[F.lit(s) for s in STATUSES])
    return model.transform(rows).select(
        "event_id",
        "machine_id",
        "timestamp",
        "status",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_status"),
        "held_out",
    )

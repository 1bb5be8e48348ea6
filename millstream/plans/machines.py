"""Reports that tie readings to the machine catalogue and its limits.

Machines are matched by exact ``machine_id`` text: ``mch-0042`` and
`` MCH-0042`` are not ``MCH-0042``. The catalogue is small and is broadcast
after its size is checked (see :mod:`millstream.operators.enrich`).
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.rules import (
    classify_status,
    clamp_reading,
    gate_production,
    round_reading,
    usable,
)
from millstream.operators.enrich import catalogue_side, enrich_with_machines
from millstream.operators.quantiles import nearest_rank_percentiles
from millstream.plans import tables as T
from millstream.schemas import READINGS, SILVER_COLUMNS, STATUS_FAILURE, STATUS_OK

LIMITS = {"temperature": "max_temperature", "vibration": "max_vibration", "energy_kw": "max_energy_kw"}


def machine_catalogue_load(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue read with its declared schema."""
    return T.machines(spark, tables)


def readings_with_machines(spark: SparkSession, tables: str) -> DataFrame:
    """Every silver reading with its machine's catalogue attributes (null when unknown)."""
    return enrich_with_machines(
        T.silver(spark, tables).select(*SILVER_COLUMNS), T.machines(spark, tables)
    )


def unknown_machine_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine id missing from the catalogue: its silver rows and time span."""
    known = catalogue_side(T.machines(spark, tables), [])
    return (
        T.silver(spark, tables)
        .join(known, "machine_id", "left_anti")
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def machine_catalogue_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalogued machine: whether its limits are known and how it reports."""
    activity = (
        T.silver(spark, tables)
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("last_seen"))
    )
    machines = T.machines(spark, tables)
    has_limits = (
        F.col("max_temperature").isNotNull()
        & F.col("max_vibration").isNotNull()
        & F.col("max_energy_kw").isNotNull()
    )
    return machines.join(activity, "machine_id", "left").select(
        "machine_id",
        has_limits.alias("has_limits"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        "last_seen",
    )


def _with_limits(spark: SparkSession, tables: str, extra: list[str] | None = None) -> DataFrame:
    return enrich_with_machines(
        T.silver(spark, tables), T.machines(spark, tables), [*(extra or []), *LIMITS.values()]
    )


def _derived(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "derived_status",
        classify_status(
            F.col("temperature"),
            F.col("vibration"),
            F.col("max_temperature"),
            F.col("max_vibration"),
        ),
    )


def derived_status(spark: SparkSession, tables: str) -> DataFrame:
    """The status each reading's values give under its machine's limits."""
    return _derived(_with_limits(spark, tables)).select(
        "event_id", "machine_id", "timestamp", "status", "derived_status"
    )


def status_rule_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reported against derived status per machine type: missed and false alerts."""
    return (
        _derived(_with_limits(spark, tables, ["type"]))
        .groupBy("type", "status", "derived_status")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def clamp_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings bounded to the producer's range, zero to 1.3 times the limit."""
    df = _with_limits(spark, tables)
    return df.select(
        "event_id",
        "machine_id",
        "timestamp",
        *[clamp_reading(F.col(r), F.col(LIMITS[r])).alias(r) for r in READINGS],
    )


def round_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Clamped readings rounded to two decimals, as the producer sends them."""
    df = _with_limits(spark, tables)
    return df.select(
        "event_id",
        "machine_id",
        "timestamp",
        *[round_reading(clamp_reading(F.col(r), F.col(LIMITS[r]))).alias(r) for r in READINGS],
    )


def gate_production_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Production counted only while the machine reports exactly ``OK``."""
    return T.silver(spark, tables).select(
        "event_id",
        "machine_id",
        "timestamp",
        "status",
        gate_production(F.col("status"), F.col("production_count")).alias("production_count"),
    )


def limit_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """One row per reading above its machine's limit, with the ratio to the limit."""
    df = T.silver(spark, tables).join(
        catalogue_side(T.machines(spark, tables), list(LIMITS.values())), "machine_id"
    )
    sensors = F.array(
        *[
            F.struct(
                F.lit(r).alias("sensor"), F.col(r).alias("reading"), F.col(m).alias("max_limit")
            )
            for r, m in LIMITS.items()
        ]
    )
    return (
        df.select("event_id", "machine_id", "timestamp", F.inline(sensors))
        .where(usable(F.col("reading")) & (F.col("reading") > F.col("max_limit")))
        .select(
            "event_id",
            "machine_id",
            "timestamp",
            "sensor",
            "reading",
            "max_limit",
            F.try_divide(F.col("reading"), F.col("max_limit")).alias("ratio"),
        )
    )


def empirical_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine: 99th percentile of temperature and vibration while status is OK.

    Machines whose OK readings are all null or NaN still appear, with null
    percentiles.
    """
    ok = T.silver(spark, tables).where(F.col("status") == F.lit(STATUS_OK))
    ok = ok.select(
        "machine_id",
        *[F.when(usable(F.col(r)), F.col(r)).alias(r) for r in ["temperature", "vibration"]],
    )
    counts = ok.groupBy("machine_id").agg(F.count(F.lit(1)).alias("ok_events"))
    temperature = nearest_rank_percentiles(
        ok, ["machine_id"], "temperature", {"p99_temperature": 0.99}
    )
    vibration = nearest_rank_percentiles(ok, ["machine_id"], "vibration", {"p99_vibration": 0.99})
    return (
        counts.join(temperature, "machine_id", "left")
        .join(vibration, "machine_id", "left")
        .select("machine_id", "ok_events", "p99_temperature", "p99_vibration")
    )


# The moment at which silence is judged, and how long counts as silent.
SILENCE_AS_OF = datetime(2025, 1, 1, 16, 0, tzinfo=timezone.utc)
SILENCE_MINUTES = 30


def silent_machines(
    spark: SparkSession,
    tables: str,
    as_of: datetime = SILENCE_AS_OF,
    minutes: float = SILENCE_MINUTES,
) -> DataFrame:
    """Machines, catalogued or not, without a reading in the ``minutes`` before ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    silver = T.silver(spark, tables)
    seen = (
        silver.where(F.col("timestamp") <= at)
        .groupBy("machine_id")
        .agg(F.max("timestamp").alias("last_seen"))
    )
    everyone = (
        silver.select("machine_id")
        .distinct()
        .join(
            T.machines(spark, tables).select("machine_id", F.lit(True).alias("catalogued")),
            "machine_id",
            "full",
        )
        .join(seen, "machine_id", "left")
    )
    silent_minutes = (F.unix_micros(at) - F.unix_micros("last_seen")).cast("double") / 6e7
    return everyone.where(
        F.col("last_seen").isNull() | (silent_minutes > F.lit(float(minutes)))
    ).select(
        "machine_id",
        "last_seen",
        silent_minutes.alias("silent_minutes"),
        F.coalesce(F.col("catalogued"), F.lit(False)).alias("catalogued"),
    )


def machine_health_board(
    spark: SparkSession, tables: str, as_of: datetime = SILENCE_AS_OF
) -> DataFrame:
    """One row per machine (catalogued or reporting) for a live status board at ``as_of``.

    last_seen and silent_minutes come from silver readings up to ``as_of``;
    latest_status is the status of the latest of those readings (null when
    that reading has none; among readings at the same instant, the greatest
    event id wins); failures_24h counts FAILURE readings in the 24 hours
    up to ``as_of``; latest_efficiency is from the machine's latest gold hour.
    Every part is a per-machine aggregation, joined on machine id.
    """
    silver = T.silver(spark, tables)
    return health_board(silver, T.gold(spark, tables), T.machines(spark, tables), as_of)


def health_board(silver: DataFrame, gold: DataFrame, machines: DataFrame, as_of: datetime) -> DataFrame:
    """The board of :func:`machine_health_board` for given tables."""
    at = F.lit(as_of).cast("timestamp")
    ids = silver.select("machine_id").unionByName(machines.select("machine_id")).distinct()
    silver = silver.where(F.col("timestamp") <= at)
    newest = F.struct(
        F.col("timestamp"), F.col("event_id").isNotNull().alias("_has_id"), F.col("event_id"), "status"
    )
    readings = silver.groupBy("machine_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.max(newest).getField("status").alias("latest_status"),
        F.count_if(
            (F.col("status") == F.lit(STATUS_FAILURE))
            & (F.col("timestamp") >= at - F.expr("INTERVAL 24 HOURS"))
        ).alias("failures_24h"),
    )
    latest_gold = gold.groupBy("machine_id").agg(
        F.max(F.struct("year", "month", "day", "hour", "efficiency")).getField("efficiency").alias(
            "latest_efficiency"
        )
    )
    catalogued = machines.select("machine_id", F.lit(True).alias("catalogued"))
    minutes = (F.unix_micros(at) - F.unix_micros("last_seen")).cast("double") / 6e7
    return (
        ids.join(catalogued, "machine_id", "left")
        .join(readings, "machine_id", "left")
        .join(latest_gold, "machine_id", "left")
        .select(
            "machine_id",
            F.coalesce(F.col("catalogued"), F.lit(False)).alias("catalogued"),
            "last_seen",
            minutes.alias("silent_minutes"),
            "latest_status",
            F.coalesce(F.col("failures_24h"), F.lit(0)).cast("bigint").alias("failures_24h"),
            "latest_efficiency",
        )
    )

"""KPI reports over silver and gold for dashboards and trend analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.functions.kpis import kpi_aggregates, status_count, with_efficiency
from millstream.functions.messages import parts_hour_start
from millstream.functions.rules import usable
from millstream.operators.enrich import enrich_with_machines
from millstream.plans import tables as T
from millstream.plans.gold import hourly_kpis
from millstream.operators.quantiles import nearest_rank_percentiles
from millstream.schemas import GOLD_COLUMNS, GOLD_KEYS, KPI_COLUMNS, PARTS, STATUS_FAILURE, STATUS_OK


def gold_full_recompute(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly KPIs for every machine and hour over the whole silver table."""
    return hourly_kpis(T.silver(spark, tables))


def machine_day_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Daily KPIs per machine (UTC dates)."""
    silver = T.silver(spark, tables)
    return with_efficiency(
        silver.groupBy("machine_id", F.to_date("timestamp").alias("event_date")).agg(
            *kpi_aggregates()
        )
    ).select("machine_id", "event_date", *KPI_COLUMNS)


def location_hour_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly KPIs per factory area; unknown machines fall under a null location."""
    df = enrich_with_machines(T.silver(spark, tables), T.machines(spark, tables), ["location"])
    return with_efficiency(
        df.groupBy("location", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
            F.count_distinct("machine_id").alias("machines"),
            F.count(F.lit(1)).alias("events"),
            *kpi_aggregates(),
        )
    ).select("location", "hour_start", "machines", "events", *KPI_COLUMNS)


def area_type_day_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily failures and production by area and type, with area subtotals and a day total."""
    df = enrich_with_machines(
        T.silver(spark, tables), T.machines(spark, tables), ["location", "type"]
    ).withColumn("event_date", F.to_date("timestamp"))
    rolled = df.rollup("event_date", "location", "type").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        status_count(STATUS_FAILURE).alias("failures"),
        status_count("ALERT").alias("alerts"),
        F.sum(F.col("production_count").cast("bigint")).alias("total_production_count"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("location_type"))
        .when(F.col("gid") == 1, F.lit("location"))
        .otherwise(F.lit("all"))
    )
    return rolled.where(F.col("gid") < 4).select(
        "event_date",
        level.alias("level"),
        "location",
        "type",
        "events",
        "failures",
        "alerts",
        "total_production_count",
    )


def fleet_hour_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-fleet hourly summary: active machines, readings, output and failure share."""
    silver = T.silver(spark, tables)
    out = with_efficiency(
        silver.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("machine_id").alias("active_machines"),
            *kpi_aggregates(),
        )
    )
    return out.select(
        "hour_start",
        "events",
        "active_machines",
        *KPI_COLUMNS,
        (F.col("failures").cast("double") / F.col("events")).alias("failure_share"),
    )


def machine_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each machine's daily readings that report exactly OK."""
    silver = T.silver(spark, tables)
    return (
        silver.groupBy("machine_id", F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), status_count(STATUS_OK).alias("ok_events"))
        .withColumn("availability", F.col("ok_events").cast("double") / F.col("events"))
    )


def top_failing_machines(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` machines with most FAILURE readings per day, ties by machine id.

    The ranking window runs over per-machine daily counts, so each day's
    partition holds at most one row per machine, never the readings.
    """
    counts = (
        T.silver(spark, tables)
        .where(F.col("status") == F.lit(STATUS_FAILURE))
        .groupBy(F.to_date("timestamp").alias("event_date"), "machine_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    order = Window.partitionBy("event_date").orderBy(F.desc("failures"), F.asc("machine_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("event_date", F.col("rank").cast("int"), "machine_id", "failures")
    )


def kpi_hour_over_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Each gold row's change in KPIs against the same machine's previous hour."""
    gold = T.gold(spark, tables).distinct().withColumn("hour_start", parts_hour_start())
    prev = gold.select(
        "machine_id",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        *[F.col(c).alias(f"prev_{c}") for c in ["avg_temperature", "total_production_count", "failures"]],
    )
    joined = gold.join(prev, ["machine_id", "hour_start"], "left")
    return joined.select(
        *GOLD_KEYS,
        (F.col("avg_temperature") - F.col("prev_avg_temperature")).alias("change_avg_temperature"),
        (F.col("total_production_count") - F.col("prev_total_production_count")).alias(
            "change_total_production_count"
        ),
        (F.col("failures") - F.col("prev_failures")).alias("change_failures"),
    )


def latest_machine_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Each machine's most recent gold row, found by aggregation rather than sorting."""
    gold = T.gold(spark, tables)
    latest = gold.groupBy("machine_id").agg(
        F.max(F.struct(*PARTS, *KPI_COLUMNS)).alias("_row")
    )
    return latest.select(
        "machine_id", *[F.col("_row").getField(c).alias(c) for c in [*PARTS, *KPI_COLUMNS]]
    ).select(*GOLD_COLUMNS)


def sampled_fleet_averages(
    spark: SparkSession, tables: str, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Hourly fleet averages from a Bernoulli sample of silver rows (``fraction`` each)."""
    sample = T.silver(spark, tables).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sampled_events"),
        F.avg(F.when(usable(F.col("temperature")), F.col("temperature"))).alias("avg_temperature"),
        F.avg(F.when(usable(F.col("vibration")), F.col("vibration"))).alias("avg_vibration"),
    )


def frequent_failing_machines(
    spark: SparkSession, tables: str, min_share: float = 0.01
) -> DataFrame:
    """Machines that produce at least ``min_share`` of all bronze FAILURE readings.

    Counts are exact: map-side combining keeps one counter per machine per task,
    which bounds memory by the number of machines.
    """
    failures = T.bronze(spark, tables).where(
        (F.col("status") == F.lit(STATUS_FAILURE)) & F.col("machine_id").isNotNull()
    )
    counts = failures.groupBy("machine_id").agg(F.count(F.lit(1)).alias("failures_estimate"))
    total = counts.agg(F.sum("failures_estimate").alias("_total"))
    # The total is a single row, so only it is sent to the tasks that hold the counts.
    return (
        counts.join(F.broadcast(total), F.col("failures_estimate") >= F.lit(min_share) * F.col("_total"))
        .select(
            "machine_id",
            "failures_estimate",
            (F.col("failures_estimate") / F.col("_total")).alias("share_estimate"),
        )
    )


def _temperature_values(spark: SparkSession, tables: str) -> DataFrame:
    return (
        T.silver(spark, tables)
        .where(usable(F.col("temperature")))
        .select("machine_id", F.to_date("timestamp").alias("event_date"), "temperature")
    )


def exact_sensor_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of temperature per machine and day."""
    out = nearest_rank_percentiles(
        _temperature_values(spark, tables),
        ["machine_id", "event_date"],
        "temperature",
        {"p50_temperature": 0.5, "p95_temperature": 0.95, "p99_temperature": 0.99},
        count_as="values",
    )
    return out.select(
        "machine_id", "event_date", "values", "p50_temperature", "p95_temperature", "p99_temperature"
    )


def approx_sensor_quantiles(
    spark: SparkSession, tables: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles from mergeable sketches; rank error at most 1/accuracy."""
    values = _temperature_values(spark, tables)
    return values.groupBy("machine_id", "event_date").agg(
        F.count(F.lit(1)).alias("values"),
        *[
            F.percentile_approx("temperature", q, accuracy).alias(f"p{int(q * 100)}_temperature")
            for q in (0.5, 0.95, 0.99)
        ],
    )


# Shifts start at these UTC hours and last eight hours.
SHIFT_HOURS = 8


def shift_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs per machine, UTC date and eight-hour shift (0: 00-08, 1: 08-16, 2: 16-24).

    For shift handover reports: the same KPIs as gold, rolled up per shift.
    """
    silver = T.silver(spark, tables)
    shift = F.floor(F.hour("timestamp") / F.lit(SHIFT_HOURS)).cast("int")
    return with_efficiency(
        silver.groupBy("machine_id", F.to_date("timestamp").alias("event_date"), shift.alias("shift")).agg(
            F.count(F.lit(1)).alias("events"), *kpi_aggregates()
        )
    ).select("machine_id", "event_date", "shift", "events", *KPI_COLUMNS)


def area_hour_of_day_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per factory area and hour of day: readings and mean load relative to machine limits.

    Load is reading / limit for usable readings of catalogued machines with a
    known limit; it shows when in the day each area runs hot, for planning.
    """
    df = enrich_with_machines(
        T.silver(spark, tables),
        T.machines(spark, tables),
        ["location", "max_temperature", "max_vibration", "max_energy_kw"],
    ).where(F.col("location").isNotNull())

    def load(reading: str, limit: str):
        ok = usable(F.col(reading)) & F.col(limit).isNotNull() & (F.col(limit) > 0)
        return F.avg(F.when(ok, F.col(reading) / F.col(limit)))

    return df.groupBy("location", F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("machine_id").alias("machines"),
        load("temperature", "max_temperature").alias("temperature_load"),
        load("vibration", "max_vibration").alias("vibration_load"),
        load("energy_kw", "max_energy_kw").alias("energy_load"),
    )

"""Reports for planning maintenance: energy use, the worth of alerts, and time between failures.

They follow each machine's readings in order, in time slices (see
:mod:`millstream.operators.sequences`), so that a busy machine is spread over many tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.functions.rules import usable
from millstream.operators.sequences import KEY, SLICE_ROWS, running_count, tie_columns, with_neighbours, with_slices
from millstream.plans import tables as T
from millstream.schemas import STATUS_ALERT, STATUS_FAILURE, STATUS_OK

HOUR_US = 3_600_000_000


def machine_energy_use(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Kilowatt-hours per machine and UTC date, and per unit produced.

    A reading's power holds until the machine's next reading, but for an hour at most, so that
    silence isn't counted as use. Readings at the same moment count as one, their mean.
    """
    silver = T.silver(spark, tables)
    readings = silver.where(usable(F.col("energy_kw"))).groupBy(KEY, "timestamp").agg(F.avg("energy_kw").alias("power"))
    linked = with_neighbours(readings.withColumn("event_id", F.lit(None).cast("string")), ["timestamp"], slice_rows)
    start = F.unix_micros("timestamp")
    end = F.least(F.unix_micros("next_timestamp"), start + HOUR_US)
    midnight = F.unix_micros(F.date_trunc("day", "timestamp") + F.expr("INTERVAL 24 HOURS"))
    day = F.to_date("timestamp")
    parts = F.array(
        F.struct(day.alias("event_date"), (F.least(end, midnight) - start).alias("micros")),
        F.struct(F.date_add(day, 1).alias("event_date"), (end - midnight).alias("micros")),
    )
    used = (
        linked.where(F.col("next_timestamp").isNotNull())
        .select(KEY, "power", F.explode(parts).alias("part"))
        .where("part.micros > 0")
        .withColumn("hours", F.col("part.micros") / F.lit(float(HOUR_US)))
        .groupBy(KEY, F.col("part.event_date").alias("event_date"))
        .agg(F.sum("hours").alias("metered_hours"), F.sum(F.col("power") * F.col("hours")).alias("energy_kwh"))
    )
    units = silver.groupBy(KEY, day.alias("event_date")).agg(F.sum("production_count").alias("units"))
    made = F.coalesce("units", F.lit(0)).cast("bigint")
    return used.join(units, [KEY, "event_date"], "left").select(
        KEY, "event_date", "metered_hours", "energy_kwh", made.alias("units"), F.try_divide("energy_kwh", made).alias("kwh_per_unit")
    )


def _with_status(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows with one of the three statuses that machines report."""
    return T.silver(spark, tables).where(F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE))


def _with_type(rows: DataFrame, spark: SparkSession, tables: str) -> DataFrame:
    return rows.join(T.machines(spark, tables).select(KEY, "type"), KEY, "left")


def with_nearest(moments: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add the time of the machine's next failure and of its last alert to each moment.

    ``moments`` has one row per machine and timestamp, with the numbers of ``failures`` and
    ``alerts`` at that time; neither ``next_failure`` nor ``last_alert`` is the moment itself.
    """
    sliced = with_slices(moments, slice_rows)
    failed, warned = F.when(F.col("failures") > 0, F.col("timestamp")), F.when(F.col("alerts") > 0, F.col("timestamp"))
    before = (Window.unboundedPreceding, -1)
    slices = sliced.groupBy(KEY, "_slice").agg(F.min(failed).alias("_failure"), F.max(warned).alias("_alert"))
    # Later rows come first where a later failure is looked for, so that both are running values.
    later, earlier = (Window.partitionBy(KEY).orderBy(order).rowsBetween(*before) for order in (F.desc("_slice"), F.asc("_slice")))
    edges = slices.select(KEY, "_slice", F.min("_failure").over(later).alias("_failure"), F.max("_alert").over(earlier).alias("_alert"))
    later, earlier = (
        Window.partitionBy(KEY, "_slice").orderBy(order).rowsBetween(*before) for order in (F.desc("timestamp"), F.asc("timestamp"))
    )
    return (
        sliced.withColumns({"next_failure": F.min(failed).over(later), "last_alert": F.max(warned).over(earlier)})
        .join(edges, [KEY, "_slice"])
        .withColumns({"next_failure": F.coalesce("next_failure", "_failure"), "last_alert": F.coalesce("last_alert", "_alert")})
        .drop("_slice", "_failure", "_alert")
    )


def alert_usefulness(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per machine type: how often a failure follows within the hour of an alert, and of an OK reading.

    Also how many failures had an alert in the hour before. Unknown machines have a null type.
    """
    counts = {"alerts": STATUS_ALERT, "ok_events": STATUS_OK, "failures": STATUS_FAILURE}
    moments = _with_status(spark, tables).groupBy(KEY, "timestamp").agg(
        *[F.count_if(F.col("status") == status).alias(name) for name, status in counts.items()]
    )
    now = F.unix_micros("timestamp")
    followed = F.unix_micros("next_failure") - now <= HOUR_US
    warned = now - F.unix_micros("last_alert") <= HOUR_US
    found = (
        _with_type(with_nearest(moments, slice_rows), spark, tables)
        .groupBy("type")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum(F.when(followed, F.col("alerts")).otherwise(0)).alias("followed_alerts"),
            F.sum("ok_events").alias("ok_events"),
            F.sum(F.when(followed, F.col("ok_events")).otherwise(0)).alias("followed_ok"),
            F.sum("failures").alias("failures"),
            F.sum(F.when(warned, F.col("failures")).otherwise(0)).alias("warned_failures"),
        )
    )
    return found.withColumns(
        {
            "alert_hit_rate": F.try_divide("followed_alerts", "alerts"),
            "ok_hit_rate": F.try_divide("followed_ok", "ok_events"),
            "warned_share": F.try_divide("warned_failures", "failures"),
        }
    )


def failure_free_runs(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Runs from a machine's return to normal to its next failure: whole hours of ``age``, and whether it ``failed``.

    A run that no failure ends is cut off at the machine's last reading.
    """
    rows = _with_status(spark, tables).select(KEY, "timestamp", "event_id", "status")
    ties = tie_columns(rows)
    failure = F.col("status") == STATUS_FAILURE
    counted = running_count(with_slices(rows, slice_rows).withColumn("_failure", failure), "_failure", "_so_far", ties)
    # A failure ends the run that began after the failure before it.
    runs = counted.groupBy(KEY, (F.col("_so_far") - failure.cast("int")).alias("run")).agg(
        F.min(F.when(F.col("status") == STATUS_OK, F.col("timestamp"))).alias("start"), F.min(F.when(failure, F.col("timestamp"))).alias("end")
    )
    last = rows.groupBy(KEY).agg(F.max("timestamp").alias("last"))
    age = F.floor((F.unix_micros(F.coalesce("end", "last")) - F.unix_micros("start")) / F.lit(HOUR_US))
    return runs.where("start IS NOT NULL").join(last, KEY).select(KEY, age.cast("int").alias("age"), F.col("end").isNotNull().alias("failed"))


def failure_free_survival(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per machine type and age in hours, the share of failure-free runs that last longer.

    This is the product-limit estimate: runs cut off by the end of the data count for as long
    as they were seen. Unknown machines have a null type.
    """
    runs = _with_type(failure_free_runs(spark, tables, slice_rows), spark, tables)
    ended = runs.groupBy("type", F.col("age").alias("age_hours")).agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures"))
    ages = ended.groupBy("type").agg(F.max("age_hours").alias("greatest")).select("type", F.explode(F.sequence(F.lit(0), "greatest")).alias("age_hours"))
    same = ages["type"].eqNullSafe(ended["type"]) & (ages["age_hours"] == ended["age_hours"])
    every = ages.join(ended, same, "left").select(
        ages["type"], ages["age_hours"], F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("failures", F.lit(0)).alias("failures")
    )
    # There is one row for each hour of age, however many runs there are.
    older, younger = (Window.partitionBy("type").orderBy(order) for order in (F.desc("age_hours"), F.asc("age_hours")))
    staying = 1 - F.col("failures") / F.col("at_risk")
    survival = F.when(F.min(staying).over(younger) > 0, F.exp(F.sum(F.ln(staying)).over(younger))).otherwise(0.0)
    return every.withColumn("at_risk", F.sum("runs").over(older)).select("type", "age_hours", "at_risk", "failures", survival.alias("survival"))

"""How sensors behave over time: common time grids, signs before failures, and lasting changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.rules import usable
from millstream.operators.running import running_sums
from millstream.operators.sequences import KEY, SLICE_ROWS, with_neighbours, with_slices
from millstream.plans import tables as T
from millstream.plans.maintenance import HOUR_US, with_nearest
from millstream.schemas import READINGS, STATUS_ALERT, STATUS_FAILURE, STATUS_OK

STEP_US = HOUR_US // 6
LIMITS = {"temperature": "max_temperature", "vibration": "max_vibration", "energy_kw": "max_energy_kw"}


def finite(reading: Column) -> Column:
    """True for a reading that is neither null, NaN nor infinite."""
    return usable(reading) & (F.abs(reading) < F.lit(float("inf")))


def _on_grid(readings: DataFrame, sensor: str, slice_rows: int) -> DataFrame:
    """One sensor's values at full ten minutes, each worked out from the readings around it."""
    values = readings.where(finite(F.col(sensor))).groupBy(KEY, "timestamp").agg(F.avg(sensor).alias("value"))
    linked = with_neighbours(values.withColumn("event_id", F.lit(None).cast("string")), ["timestamp", "value"], slice_rows)
    start, after = F.unix_micros("timestamp"), F.unix_micros("next_timestamp")
    near = F.coalesce(after - start <= HOUR_US, F.lit(False))
    # A reading stands for the grid times from its own up to, but without, that of the next reading.
    end = F.when(near, after - 1).otherwise(start)
    first = start + F.pmod(-start, F.lit(STEP_US))
    steps = linked.where(first <= end).withColumn("at", F.explode(F.sequence(first, end, F.lit(STEP_US))))
    rise = (F.col("next_value") - F.col("value")) * ((F.col("at") - start) / (after - start))
    value = F.when(F.col("at") == start, F.col("value")).otherwise(F.col("value") + rise)
    return steps.select(KEY, F.timestamp_micros("at").alias("grid_ts"), *[(value if s == sensor else F.lit(None).cast("double")).alias(s) for s in READINGS])


def regular_sensor_series(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each machine's sensors at every full ten minutes, on straight lines between its readings.

    Gaps of more than an hour are not bridged. Grid times at which no sensor has a value are left out.
    """
    silver = T.silver(spark, tables)
    temperature, vibration, energy = (_on_grid(silver, sensor, slice_rows) for sensor in READINGS)
    return temperature.unionByName(vibration).unionByName(energy).groupBy(KEY, "grid_ts").agg(*[F.max(s).alias(s) for s in READINGS])


def shared_cause_failures(spark: SparkSession, tables: str, minutes: int = 15) -> DataFrame:
    """Areas and times in which clearly more machines fail together than the area's usual share.

    Clearly more is three standard deviations, and two machines at least. Machines are counted, not
    readings, so one that repeats itself doesn't weigh more.
    """
    slot = F.floor(F.unix_seconds("timestamp") / F.lit(60 * minutes)) * (60 * minutes)
    reported = T.silver(spark, tables).where(F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE))
    machines = reported.groupBy(KEY, slot.alias("slot")).agg(F.max((F.col("status") == STATUS_FAILURE).cast("int")).alias("failed"))
    placed = machines.join(T.machines(spark, tables).where("location IS NOT NULL").select(KEY, "location"), KEY)
    slots = placed.groupBy("location", "slot").agg(F.count("*").alias("reporting"), F.sum("failed").alias("failing"))
    usual = slots.groupBy("location").agg((F.sum("failing") / F.sum("reporting")).alias("usual_share"))
    expected = F.col("reporting") * F.col("usual_share")
    found = slots.join(usual, "location").withColumn("expected_failing", expected)
    excess = F.col("failing") - F.col("expected_failing")
    return found.where((F.col("failing") >= 2) & (excess > 3 * F.sqrt(F.col("expected_failing") * (1 - F.col("usual_share"))))).select(
        "location", F.timestamp_seconds("slot").alias("slot_start"), "reporting", "failing", "expected_failing"
    )


def readings_before_failure(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Mean load on each sensor by machine type and time left until the next failure.

    ``steps_before`` counts ten minutes, up to two hours; null stands for all readings further away.
    """
    rows = T.silver(spark, tables).where(F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE))
    rows = rows.join(T.machines(spark, tables).select(KEY, "type", *LIMITS.values()), KEY)
    working = F.col("status") != STATUS_FAILURE
    sums = []
    for sensor, limit in LIMITS.items():
        load = F.when(working & finite(F.col(sensor)) & (F.col(limit) > 0), F.try_divide(F.col(sensor), F.col(limit)))
        sums += [F.sum(load).alias(f"{sensor}_sum"), F.count(load).alias(f"{sensor}_n")]
    moments = rows.groupBy(KEY, "type", "timestamp").agg(
        F.count_if(working).alias("readings"), F.count_if(~working).alias("failures"), F.lit(0).alias("alerts"), *sums
    )
    wait = F.unix_micros("next_failure") - F.unix_micros("timestamp")
    steps = F.when(wait < 2 * HOUR_US, F.floor(wait / F.lit(STEP_US)).cast("int"))
    means = [
        F.try_divide(F.sum(f"{sensor}_sum"), F.sum(f"{sensor}_n")).alias(name)
        for sensor, name in zip(LIMITS, ("temperature_load", "vibration_load", "energy_load"))
    ]
    near = with_nearest(moments, slice_rows).where("readings > 0")
    return near.groupBy("type", steps.alias("steps_before")).agg(F.sum("readings").alias("readings"), *means)


def temperature_level_shifts(spark: SparkSession, tables: str, least: int = 10, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per machine, the time that best splits its normal temperatures into two levels.

    The best split leaves the least squared differences from the means of its two sides, with
    ``least`` readings or more on each; of equally good ones the earliest counts.
    """
    rows = T.silver(spark, tables).where((F.col("status") == STATUS_OK) & finite(F.col("temperature")))
    levels = rows.groupBy(KEY).agg(F.count("*").alias("readings"), F.avg("temperature").alias("level"), F.min("temperature").alias("low"), F.max("temperature").alias("high"))
    levels = levels.where((F.col("readings") >= 2 * least) & (F.col("low") < F.col("high"))).drop("low", "high")
    # Differences from the machine's mean keep the sums small, whatever the temperature's level.
    off = F.col("temperature") - F.col("level")
    moments = rows.join(levels, KEY).groupBy(KEY, "timestamp").agg(F.count("*").alias("n"), F.sum(off).alias("off"), F.sum(off * off).alias("squares"))
    totals = moments.groupBy(KEY).agg(F.sum("off").alias("all_off"), F.sum("squares").alias("all_squares"))
    summed = running_sums(with_slices(moments, slice_rows), [KEY], "_slice", "timestamp", ["n", "off"]).join(levels, KEY).join(totals, KEY)
    n, total = F.col("n_upto") - F.col("n"), F.col("off_upto") - F.col("off")
    splits = summed.withColumns({"n1": n, "n2": F.col("readings") - n, "s1": total, "s2": F.col("all_off") - total}).where(
        (F.col("n1") >= least) & (F.col("n2") >= least)
    )
    error = F.col("all_squares") - F.col("s1") * F.col("s1") / F.col("n1") - F.col("s2") * F.col("s2") / F.col("n2")
    splits = splits.withColumn("error", F.greatest(error, F.lit(0.0)))
    best = splits.groupBy(KEY).agg((F.min("error") * (1 + 1e-9)).alias("least_error"))
    picked = F.struct(
        F.col("timestamp").alias("shift_ts"),
        (F.col("level") + F.col("s1") / F.col("n1")).alias("mean_before"),
        (F.col("level") + F.col("s2") / F.col("n2")).alias("mean_after"),
        (1 - F.col("error") / F.col("all_squares")).alias("explained"),
    )
    first = splits.join(best, KEY).where("error <= least_error").groupBy(KEY, "readings").agg(F.min(picked).alias("best"))
    return first.select(KEY, "readings", "best.*")

"""Per-machine time-series analyses over silver.

Ordered analyses run in time slices (see :mod:`millstream.operators.sequences`)
so that a machine with a large share of the readings is spread over many tasks.
"""

import pandas as pd
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from millstream.functions.rules import usable
from millstream.operators.sequences import (
    KEY,
    MINUTE_US,
    SLICE_ROWS,
    running_count,
    tie_columns,
    with_neighbours,
    with_slices,
)
from millstream.plans import tables as T
from millstream.schemas import READINGS, STATUS_ALERT, STATUS_FAILURE, STATUS_OK
from millstream.sources.workspace import checkpoint_root

ORDER_COLUMNS = ["event_id", "machine_id", "timestamp"]
HOUR_US = 60 * MINUTE_US


def status_transitions(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per machine, how often consecutive readings move from one status to another."""
    rows = T.silver(spark, tables).where(F.col("status").isNotNull())
    rows = rows.select(*ORDER_COLUMNS, "status")
    linked = with_neighbours(rows, ["status"], slice_rows)
    return (
        linked.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
        .groupBy(KEY, F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def _episode_rows(spark: SparkSession, tables: str, slice_rows: int) -> DataFrame:
    """Trouble readings tagged with their episode number per machine."""
    rows = (
        T.silver(spark, tables)
        .where(F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE))
        .select(*ORDER_COLUMNS, "status")
    )
    ties = tie_columns(rows)
    trouble = F.col("status").isin(STATUS_ALERT, STATUS_FAILURE)
    linked = with_neighbours(rows, ["status", "timestamp"], slice_rows).withColumn(
        "_trouble", trouble
    )
    prev_trouble = F.coalesce(F.col("prev_status").isin(STATUS_ALERT, STATUS_FAILURE), F.lit(False))
    starts = linked.withColumn("_start", F.col("_trouble") & ~prev_trouble)
    numbered = running_count(starts, "_start", "episode", ties)
    return numbered.where(F.col("_trouble"))


def _episodes(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    rows = _episode_rows(spark, tables, slice_rows)
    return rows.groupBy(KEY, "episode").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == F.lit(STATUS_FAILURE)).alias("failures"),
        F.min(F.when(F.col("next_status") == F.lit(STATUS_OK), F.col("next_timestamp"))).alias("recovered_ts"),
    )


def failure_episodes(spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Maximal runs of consecutive ALERT/FAILURE readings per machine, with recovery time.

    Only a run's last reading is followed by an OK reading, whose time is the
    recovery time.
    """
    return _episodes(spark, tables, slice_rows).select(
        KEY, "start_ts", "end_ts", "events", "failures", "recovered_ts"
    )


def _hours(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def mean_time_between_failures(
    spark: SparkSession, tables: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Per machine: failure episodes, mean hours between their starts, and downtime.

    The mean of consecutive gaps telescopes to (last start - first start) /
    (episodes - 1), so no ordering of episodes is needed.
    """
    machines = (
        T.silver(spark, tables)
        .where(F.col("status").isin(STATUS_OK, STATUS_ALERT, STATUS_FAILURE))
        .select(KEY)
        .distinct()
    )
    failing = _episodes(spark, tables, slice_rows).where(F.col("failures") > 0)
    recovery = F.coalesce(F.col("recovered_ts"), F.col("end_ts"))
    per_machine = failing.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("failure_episodes"),
        F.min("start_ts").alias("_first"),
        F.max("start_ts").alias("_last"),
        F.sum(_hours(recovery, F.col("start_ts"))).alias("downtime_hours"),
    )
    n = F.col("failure_episodes")
    return machines.join(per_machine, KEY, "left").select(
        KEY,
        F.coalesce(n, F.lit(0)).cast("bigint").alias("failure_episodes"),
        F.when(n >= 2, _hours(F.col("_last"), F.col("_first")) / (n - 1)).alias("mtbf_hours"),
        F.coalesce(F.col("downtime_hours"), F.lit(0.0)).alias("downtime_hours"),
    )


# Hours that one array may hold while a gap is spelled out.
GAP_HOURS = 1000


def missing_machine_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Hours without readings between each machine's first and last reading hour.

    They lie between one hour with readings and the next, so only gaps are spelled out.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_US))
    present = T.silver(spark, tables).select(KEY, hour.alias("_hour")).distinct()
    following = F.lead("_hour").over(Window.partitionBy(KEY).orderBy("_hour"))
    gaps = present.select(KEY, (F.col("_hour") + 1).alias("_from"), (following - 1).alias("_to"))
    parts = gaps.where("_from <= _to").select(
        KEY, "_to", F.explode(F.sequence("_from", "_to", F.lit(GAP_HOURS).cast("bigint"))).alias("_from")
    )
    last = F.least(F.col("_to"), F.col("_from") + F.lit(GAP_HOURS - 1))
    return parts.select(KEY, F.explode(F.sequence("_from", last)).alias("_hour")).select(
        KEY, F.timestamp_micros(F.col("_hour") * F.lit(HOUR_US)).alias("hour_start")
    )


def rolling_hour_averages(
    spark: SparkSession, tables: str, part_us: int = MINUTE_US
) -> DataFrame:
    """For every reading, the machine's mean temperature and vibration over the hour up to it.

    The window is ``[timestamp - 1 h, timestamp]`` with ties included; a mean
    is NaN when the window holds a NaN and null when it holds no value.

    Time is cut into blocks of one hour. A window is the head of its reading's
    block and the tail of the block before, and each is a running sum in its
    own direction, so a reading never touches windows that it isn't in. Sums
    run within parts of ``part_us`` microseconds, and the totals of a block's
    other parts are added, so no task holds a machine's whole hour.
    """
    rows = T.silver(spark, tables).select(*ORDER_COLUMNS, "temperature", "vibration")
    readings = ["temperature", "vibration"]
    instants = rows.groupBy(KEY, F.unix_micros("timestamp").alias("_us")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(f"{c}_sum") for c in readings],
        *[F.count(c).alias(f"{c}_n") for c in readings],
    )
    measures = [c for c in instants.columns if c not in (KEY, "_us")]
    # Each instant stands in its own block, for heads, and one hour later, for tails.
    points = instants.withColumn("_tail", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "_us", F.when(F.col("_tail"), F.col("_us") + F.lit(HOUR_US)).otherwise(F.col("_us"))
    )
    block = F.floor(F.col("_us") / F.lit(HOUR_US))
    part = F.floor(F.pmod(F.col("_us"), F.lit(HOUR_US)) / F.lit(part_us))
    points = points.select(
        KEY,
        "_us",
        block.alias("_block"),
        part.alias("_part"),
        "_tail",
        *[F.when(~F.col("_tail"), F.col(c)).alias(f"head_{c}") for c in measures],
        *[F.when(F.col("_tail"), F.col(c)).alias(f"tail_{c}") for c in measures],
    )
    sides = [f"{side}_{c}" for side in ("head", "tail") for c in measures]
    totals = points.groupBy(KEY, "_block", "_part").agg(*[F.sum(c).alias(c) for c in sides])

    def other_parts(c: str):
        order = F.col("_part") if c.startswith("head") else F.col("_part").desc()
        others = Window.partitionBy(KEY, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.sum(c).over(others).alias(f"_other_{c}")

    def same_part(c: str):
        order = F.col("_us") if c.startswith("head") else F.col("_us").desc()
        upto = Window.partitionBy(KEY, "_block", "_part").orderBy(order)
        return F.sum(c).over(upto.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(c)

    others = totals.select(KEY, "_block", "_part", *[other_parts(c) for c in sides])
    windows = (
        points.select(KEY, "_us", "_block", "_part", "_tail", *[same_part(c) for c in sides])
        .where(~F.col("_tail"))
        .join(others, [KEY, "_block", "_part"])
    )

    def inside(c: str):
        parts = [F.col(f"{place}{side}_{c}") for side in ("head", "tail") for place in ("", "_other_")]
        return sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))

    per_instant = windows.select(
        KEY,
        F.timestamp_micros("_us").alias("timestamp"),
        inside("rows").alias("window_events"),
        *[
            F.when(inside(f"{c}_n") > 0, inside(f"{c}_sum") / inside(f"{c}_n")).alias(f"rolling_avg_{c}")
            for c in readings
        ],
    )
    return rows.join(per_instant, [KEY, "timestamp"]).select(
        *ORDER_COLUMNS, "window_events", "rolling_avg_temperature", "rolling_avg_vibration"
    )


# Weight of the newest reading in the smoothed temperature.
EWMA_ALPHA = 0.2

_SLICE_SUMMARY = T_.StructType(
    [
        T_.StructField(KEY, T_.StringType()),
        T_.StructField("_slice", T_.LongType()),
        T_.StructField("n", T_.LongType()),
        T_.StructField("local_last", T_.DoubleType()),
        T_.StructField("first_value", T_.DoubleType()),
    ]
)
_CARRY = T_.StructType(
    [
        T_.StructField(KEY, T_.StringType()),
        T_.StructField("_slice", T_.LongType()),
        T_.StructField("carry", T_.DoubleType()),
    ]
)
_EWMA_OUT = T_.StructType(
    [
        T_.StructField("event_id", T_.StringType()),
        T_.StructField(KEY, T_.StringType()),
        T_.StructField("timestamp", T_.TimestampType()),
        T_.StructField("temperature", T_.DoubleType()),
        T_.StructField("ewma_temperature", T_.DoubleType()),
    ]
)


def _smooth(values: pd.Series, start: float, alpha: float) -> pd.Series:
    """``s_i = alpha * x_i + (1 - alpha) * s_(i-1)`` from ``s_0 = start`` (C loop in pandas)."""
    seeded = pd.concat([pd.Series([start]), values.reset_index(drop=True)], ignore_index=True)
    return seeded.ewm(alpha=alpha, adjust=False).mean().iloc[1:].reset_index(drop=True)


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(_null_id=pdf["event_id"].isna())
    return pdf.sort_values(["timestamp", "_null_id", "event_id", "temperature"], kind="mergesort")


def ewma_temperature(
    spark: SparkSession, tables: str, alpha: float = EWMA_ALPHA, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Exponentially smoothed temperature per machine, one row per usable reading.

    The recurrence is linear, so slices are smoothed independently from zero,
    their summaries (length, last value) are chained per machine into the
    value each slice starts from, and a second pass smooths every slice from
    its start value. Slices hold about ``slice_rows`` readings, which bounds
    the pandas frames; the per-machine chain holds one row per slice.
    """
    rows = with_slices(
        T.silver(spark, tables)
        .where(usable(F.col("temperature")))
        .select(*ORDER_COLUMNS, "temperature"),
        slice_rows,
    )

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        local = _smooth(pdf["temperature"], 0.0, alpha)
        return pd.DataFrame(
            {
                KEY: [pdf[KEY].iloc[0]],
                "_slice": [int(pdf["_slice"].iloc[0])],
                "n": [len(pdf)],
                "local_last": [float(local.iloc[-1])],
                "first_value": [float(pdf["temperature"].iloc[0])],
            }
        )

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_slice")
        carry = float(pdf["first_value"].iloc[0])
        out = []
        for n, local_last in zip(pdf["n"], pdf["local_last"]):
            out.append(carry)
            carry = (1 - alpha) ** int(n) * carry + float(local_last)
        return pd.DataFrame({KEY: pdf[KEY].values, "_slice": pdf["_slice"].values, "carry": out})

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        values = _smooth(pdf["temperature"], float(pdf["carry"].iloc[0]), alpha)
        return pd.DataFrame(
            {
                "event_id": pdf["event_id"].values,
                KEY: pdf[KEY].values,
                "timestamp": pdf["timestamp"].values,
                "temperature": pdf["temperature"].values,
                "ewma_temperature": values.values,
            }
        )

    summaries = rows.groupBy(KEY, "_slice").applyInPandas(summarise, _SLICE_SUMMARY)
    carries = summaries.groupBy(KEY).applyInPandas(chain, _CARRY)
    return rows.join(carries, [KEY, "_slice"]).groupBy(KEY, "_slice").applyInPandas(
        smooth, _EWMA_OUT
    )


def reading_outliers(spark: SparkSession, tables: str, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population deviations from their machine's mean."""
    silver = T.silver(spark, tables)
    long = silver.select(
        *ORDER_COLUMNS,
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("sensor"), F.col(r).alias("reading")) for r in READINGS])
        ),
    ).where(usable(F.col("reading")))
    stats = long.groupBy(KEY, "sensor").agg(
        F.avg("reading").alias("_mean"), F.stddev_pop("reading").alias("_sd")
    )
    z = (F.col("reading") - F.col("_mean")) / F.col("_sd")
    return (
        long.join(stats, [KEY, "sensor"])
        .where((F.col("_sd") > 0) & (F.abs(F.col("reading") - F.col("_mean")) > F.lit(sigmas) * F.col("_sd")))
        .select(*ORDER_COLUMNS, "sensor", "reading", z.alias("z"))
    )


def robust_sensor_baseline(
    spark: SparkSession, tables: str, sigmas: float = 3.0
) -> DataFrame:
    """Per machine, the mean and deviation of OK temperatures after repeated 3-sigma trimming.

    Every pass is one distributed aggregation over the values still kept;
    a machine stops at its first pass that discards nothing. Equal values are
    never discarded, whatever rounding does to their mean. The kept values
    are checkpointed each pass, so the plan does not grow with the passes.
    """
    checkpoint_root(spark)
    values = (
        T.silver(spark, tables)
        .where((F.col("status") == F.lit(STATUS_OK)) & usable(F.col("temperature")))
        .select(KEY, F.col("temperature").alias("v"))
    )
    totals = values.groupBy(KEY).agg(F.count(F.lit(1)).alias("_total"))
    kept = values
    done = None
    for number in count(1):
        stats = kept.groupBy(KEY).agg(
            F.avg("v").alias("baseline_mean"),
            F.stddev_pop("v").alias("baseline_sd"),
            F.count(F.lit(1)).alias("kept"),
            (F.min("v") < F.max("v")).alias("_differ"),
        )
        distance = F.abs(F.col("v") - F.col("baseline_mean"))
        far = F.col("_differ") & (distance > F.lit(sigmas) * F.col("baseline_sd"))
        marked = kept.join(stats, KEY).withColumn("_far", far)
        dropped = marked.groupBy(KEY).agg(F.count_if("_far").alias("_dropped"))
        settled = stats.join(dropped, KEY).where(F.col("_dropped") == 0).drop("_dropped", "_differ")
        settled = settled.withColumn("passes", F.lit(number)).checkpoint()
        done = settled if done is None else done.unionByName(settled)
        kept = (
            marked.join(settled.select(KEY), KEY, "left_anti")
            .where(~F.col("_far"))
            .select(KEY, "v")
            .checkpoint()
        )
        if kept.isEmpty():
            break
    return done.join(totals, KEY).select(
        KEY,
        "baseline_mean",
        "baseline_sd",
        "kept",
        (F.col("_total") - F.col("kept")).alias("removed"),
        F.col("passes").cast("int"),
    )

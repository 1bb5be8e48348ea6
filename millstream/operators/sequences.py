"""Ordered per-machine sequences, computed in time slices.

Analyses such as status transitions, trouble episodes and smoothing follow
each machine's readings in order. One ``Window.partitionBy(machine)`` would
put a whole machine's history, possibly a large share of all rows, into one
task. Here a machine's timeline is cut into time slices. Slices are
processed in parallel, and their edges are stitched with small per-slice
summaries (first and last row, counts), whose size grows with the number of
slices rather than with rows.

Slice widths adapt per machine: the machine's busiest minute sets a width
at which a slice holds about ``slice_rows`` readings (at most a day, at
least a microsecond), so a busy machine gets many narrow slices and a quiet
one a few wide ones.

Rows are ordered by ``timestamp``, then ``event_id`` ascending with nulls
last; the remaining columns only break exact ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Readings per slice to aim for.
SLICE_ROWS = 200_000

KEY = "machine_id"
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def slice_widths(df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per machine, a slice width in microseconds from its busiest minute."""
    minute = F.floor(F.unix_micros("timestamp") / F.lit(MINUTE_US))
    peaks = (
        df.groupBy(KEY, minute.alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(KEY)
        .agg(F.max("_n").alias("_peak"))
    )
    width = F.floor(F.lit(float(MINUTE_US * slice_rows)) / F.col("_peak"))
    return peaks.select(
        KEY, F.greatest(F.lit(1), F.least(F.lit(DAY_US), width)).cast("bigint").alias("_width")
    )


def with_slices(df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``_slice``: the reading's time slice within its machine's timeline."""
    return (
        df.join(slice_widths(df, slice_rows), KEY)
        .withColumn("_slice", F.floor(F.unix_micros("timestamp") / F.col("_width")).cast("bigint"))
        .drop("_width")
    )


def order_key(extra: Sequence[str] = ()) -> list[Column]:
    """Sort columns for the reading order (timestamp, event id with nulls last)."""
    return [
        F.col("timestamp"),
        F.col("event_id").isNull(),
        F.col("event_id"),
        *[F.col(c) for c in extra],
    ]


def with_neighbours(
    df: DataFrame,
    carry: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``carry`` column.

    They hold the previous and next row of the same machine in reading order,
    null at either end of the machine's history.
    """
    carry = list(carry)
    ties = tie_columns(df)
    sliced = with_slices(df, slice_rows)
    rows = sliced
    in_slice = Window.partitionBy(KEY, "_slice").orderBy(*order_key(ties))
    for c in carry:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(in_slice)).withColumn(
            f"next_{c}", F.lead(c).over(in_slice)
        )
    rows = rows.withColumn("_first", F.lag(F.lit(1)).over(in_slice).isNull()).withColumn(
        "_last", F.lead(F.lit(1)).over(in_slice).isNull()
    )

    ordered = F.struct(
        F.col("timestamp").alias("t"),
        F.col("event_id").isNull().alias("n"),
        F.col("event_id").alias("e"),
        *[F.col(c).alias(f"x{i}") for i, c in enumerate(ties)],
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    slices = sliced.groupBy(KEY, "_slice").agg(
        F.min(ordered).alias("_head"), F.max(ordered).alias("_tail")
    )
    by_slice = Window.partitionBy(KEY).orderBy("_slice")
    edges = slices.select(
        KEY,
        "_slice",
        F.lag("_tail").over(by_slice).alias("_before"),
        F.lead("_head").over(by_slice).alias("_after"),
    )
    joined = rows.join(edges, [KEY, "_slice"], "left")
    for c in carry:
        joined = joined.withColumn(
            f"prev_{c}",
            F.when(F.col("_first"), F.col(f"_before.c_{c}")).otherwise(F.col(f"prev_{c}")),
        ).withColumn(
            f"next_{c}",
            F.when(F.col("_last"), F.col(f"_after.c_{c}")).otherwise(F.col(f"next_{c}")),
        )
    return joined.drop("_first", "_last", "_before", "_after")


def tie_columns(df: DataFrame) -> list[str]:
    """Columns that break exact ties in reading order."""
    return [c for c in df.columns if c not in ("timestamp", "event_id", KEY)]


def running_count(df: DataFrame, flag: str, out: str, ties: Sequence[str]) -> DataFrame:
    """Add ``out``: rows with ``flag`` true so far in the machine's history, this row included.

    ``df`` must carry the ``_slice`` column of :func:`with_neighbours`, and
    ``ties`` must be the tie columns of the frame given to it.
    """
    in_slice = (
        Window.partitionBy(KEY, "_slice")
        .orderBy(*order_key(ties))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.sum(F.col(flag).cast("bigint")).over(in_slice))
    per_slice = df.groupBy(KEY, "_slice").agg(F.sum(F.col(flag).cast("bigint")).alias("_n"))
    before = per_slice.select(
        KEY,
        "_slice",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(KEY)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(before, [KEY, "_slice"], "left")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_local", "_offset")
    )

"""Exact nearest-rank percentiles that scale with distinct values, not rows.

The nearest-rank ``q`` percentile of ``n`` values is the smallest value ``v``
with at least ``ceil(q * n)`` values at or below it. Readings are first
counted per distinct value (an aggregation combined map-side), then a
running sum over each group's distinct values, sorted and spillable, finds
the first value whose running count reaches each rank. No task holds a
group's readings in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_as: str | None = None,
) -> DataFrame:
    """Per group of ``groups``: one column per ``quantiles`` entry (name -> q).

    Null values are ignored; a group with no values gets null percentiles
    (and a zero ``count_as`` when asked for).
    """
    groups = list(groups)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = (
        Window.partitionBy(*groups)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = counted.select(
        *groups,
        value,
        F.sum("_n").over(upto).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"),
    )
    picks = [
        F.min(F.when(F.col("_upto") >= F.ceil(F.lit(q) * F.col("_total")), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    if count_as:
        picks.append(F.max("_total").alias(count_as))
    return running.groupBy(*groups).agg(*picks)

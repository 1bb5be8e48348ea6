"""Running sums over long ordered groups, computed in blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: Sequence[str], block: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto``: the column's sum over the key's rows up to this one in ``order``.

    ``block`` is a column that never falls as ``order`` rises, so each block is summed by a task
    of its own and only one row a block is ordered for a whole key. ``keys`` and ``block`` are never null.
    """
    inside = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, block).agg(*[F.sum(c).alias(c) for c in columns])
    offsets = blocks.select(*keys, block, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    local = rows.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in columns})
    summed = local.join(offsets, [*keys, block])
    return summed.withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_before_{c}") for c in columns}).drop(
        *[f"_before_{c}" for c in columns]
    )

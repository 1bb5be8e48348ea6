"""Joining readings to the machine catalogue."""

from pyspark.sql import DataFrame

from millstream.schemas import MACHINE_ATTRIBUTES


def catalogue_side(machines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The catalogue columns to join.

    There is no hint: the planner broadcasts the catalogue if its size in bytes allows,
    also at run time.
    """
    return machines.select("machine_id", *(columns if columns is not None else MACHINE_ATTRIBUTES))


def enrich_with_machines(
    readings: DataFrame, machines: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Attach catalogue attributes by exact ``machine_id``; unknown machines keep nulls.

    The catalogue holds one row per machine, so no reading is repeated or lost.
    """
    return readings.join(catalogue_side(machines, columns), "machine_id", "left").select(
        *readings.columns, *[c for c in (columns or MACHINE_ATTRIBUTES)]
    )

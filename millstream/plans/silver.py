"""The silver refresh: clean recent bronze rows and upsert them by ``event_id``."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from millstream.operators.cleaning import lookback_filter, now_utc, to_silver
from millstream.operators.enrich import enrich_with_machines
from millstream.schemas import BRONZE_SCHEMA, PARTS, SILVER_COLUMNS, SILVER_SCHEMA
from millstream.session import prepare
from millstream.sources.rewrites import current_rows
from millstream.sources.tables import create_or_upsert

LOG = logging.getLogger("millstream")


@dataclass
class RefreshReport:
    """What a refresh did: rows in its window, whether it wrote or created the table."""

    window_rows: int
    written: bool
    created: bool
    table_rows: int | None = None


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    as_of: datetime | None = None,
    hours: float | None = 1,
    machines: DataFrame | None = None,
    processed_at: datetime | None = None,
    log=LOG.info,
    prune_partitions: bool = True,
) -> RefreshReport:
    """Promote the bronze rows of the last ``hours`` before ``as_of`` into silver.

    The window has no upper bound, so rows stamped ahead of ``as_of`` are
    promoted too; older rows wait for a backfill (a larger ``hours``). An empty
    window ends the job without writing or creating anything. When silver
    does not exist yet it is created from the window; otherwise cleaned rows
    replace silver rows with the same ``event_id`` whole (moving them to their
    new hour if it changed) and the rest are inserted. ``machines`` adds the
    catalogue attributes as new silver columns.

    ``prune_partitions`` also bounds the hour partition columns, so that a
    bronze table written by the ingest stream (whose partitions derive from
    the timestamp) is read only from the window's hours. Turn it off for a
    bronze table whose hour columns may disagree with its timestamps.
    ``hours=None`` promotes all of bronze (a first load or full rebuild).
    """
    prepare(spark)
    as_of = as_of or now_utc()
    processed_at = processed_at or now_utc()
    bronze = current_rows(spark, bronze_path, BRONZE_SCHEMA)
    if hours is None:
        window = bronze
    else:
        window = lookback_filter(bronze, as_of, hours, partitioned=prune_partitions)
    window_rows = window.count()
    since = "all time" if hours is None else f"{as_of} - {hours} h"
    log(f"silver refresh: {window_rows} bronze rows since {since}")
    if window_rows == 0:
        return RefreshReport(0, False, False)
    rows = to_silver(window, processed_at).select(*SILVER_COLUMNS)
    if machines is not None:
        rows = enrich_with_machines(rows, machines)
    if hours is not None:
        # Every job of the upsert reads the cleaned window; a whole bronze table is too large to keep.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        created = create_or_upsert(
            spark, silver_path, rows, ["event_id"], PARTS, SILVER_SCHEMA, create_mode="overwrite"
        )
        return RefreshReport(window_rows, True, created)
    finally:
        rows.unpersist()

"""Catching up: events that silver still lacks, and exactly the gold hours they touch.

The hourly refresh looks at recent events only, so those that arrive later than that stay in
bronze. This job promotes them whenever it runs, and recomputes only the machine-hours that gain
a row. Gold is written before silver: a run that fails in between leaves the events missing from
silver, so the next run finds and promotes them again, with the same result.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millstream.operators.cleaning import lookback_filter, now_utc, to_silver
from millstream.plans.gold import hourly_kpis
from millstream.schemas import BRONZE_SCHEMA, GOLD_KEYS, GOLD_SCHEMA, PARTS, SILVER_COLUMNS, SILVER_SCHEMA
from millstream.session import prepare
from millstream.sources import key_index
from millstream.sources.rewrites import current_rows
from millstream.sources.tables import create_or_upsert, ensure_index, keyed, read_table, table_exists, write_table
from millstream.sources.workspace import scratch_path

LOG = logging.getLogger("millstream")


@dataclass
class CatchUpReport:
    """Events added to silver and machine-hours recomputed in gold."""

    promoted: int
    recomputed: int


def missing_events(spark: SparkSession, events: DataFrame, silver_path: str) -> DataFrame:
    """The ``events`` (silver rows) whose ids silver doesn't hold."""
    if not table_exists(spark, silver_path):
        return events
    ensure_index(spark, silver_path, "event_id")
    stored = keyed(read_table(spark, silver_path, SILVER_SCHEMA), "event_id")
    held = key_index.stored_keys(stored, keyed(events, "event_id"), silver_path)
    return events.join(held.withColumnRenamed("key", "event_id"), "event_id", "left_anti").select(*SILVER_COLUMNS)


def recomputed_hours(silver: DataFrame, added: DataFrame) -> DataFrame:
    """Gold rows of every machine and hour that ``added`` rows fall into, from these and silver's.

    Only the hours that gain a row are read.
    """
    touched = added.select(*GOLD_KEYS).distinct()
    old = key_index.within(silver, touched, PARTS).join(touched, GOLD_KEYS, "left_semi")
    return hourly_kpis(old.select(*SILVER_COLUMNS).unionByName(added))


def catch_up(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    since: datetime,
    processed_at: datetime | None = None,
    log=LOG.info,
    prune_partitions: bool = True,
) -> CatchUpReport:
    """Promote all bronze events stamped from ``since`` on that silver lacks, and refresh gold for them.

    Silver's own rows stay as they are. Bronze is cleaned as in
    :func:`millstream.plans.silver.refresh_silver`, which also explains ``prune_partitions``. Running
    it again changes nothing. The new rows are staged under ``spark.checkpoint.dir``.
    """
    prepare(spark)
    bronze = current_rows(spark, bronze_path, BRONZE_SCHEMA)
    window = lookback_filter(bronze, since, 0, partitioned=prune_partitions)
    staged = scratch_path(spark, "catch-up")
    missing_events(spark, to_silver(window, processed_at or now_utc()).select(*SILVER_COLUMNS), silver_path).write.parquet(staged)
    added = read_table(spark, staged, SILVER_SCHEMA)
    promoted = added.count()
    if not promoted:
        log("catch-up: silver lacks no events")
        return CatchUpReport(0, 0)
    silver_exists = table_exists(spark, silver_path)
    silver = read_table(spark, silver_path, SILVER_SCHEMA) if silver_exists else spark.createDataFrame([], SILVER_SCHEMA)
    recomputed = added.select(*GOLD_KEYS).distinct().count()
    create_or_upsert(spark, gold_path, recomputed_hours(silver, added), GOLD_KEYS, PARTS, GOLD_SCHEMA, create_mode="append")
    if silver_exists:
        key_index.add_entries(keyed(added, "event_id"), silver_path)
    write_table(added, silver_path, "append", PARTS)
    log(f"catch-up: {promoted} events promoted, {recomputed} machine-hours recomputed")
    return CatchUpReport(promoted, recomputed)

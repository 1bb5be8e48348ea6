"""Upkeep of the bronze table: merging its small files, and removing rows that silver holds."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millstream.operators.cleaning import now_utc
from millstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from millstream.session import prepare
from millstream.sources.rewrites import TARGET_BYTES, compact, remove_rows
from millstream.sources.tables import read_table

LOG = logging.getLogger("millstream")


@dataclass
class CompactionReport:
    """Files that hold the table's rows before and after."""

    files_before: int
    files_after: int


def compact_bronze(spark: SparkSession, bronze_path: str, target_bytes: int = TARGET_BYTES, log=LOG.info) -> CompactionReport:
    """Merge the small files that the bronze stream leaves in each hour.

    The stream may go on meanwhile and afterwards. Read the table with
    :func:`millstream.streaming.bronze.read_bronze` to profit from the merged files.
    """
    report = CompactionReport(*compact(prepare(spark), bronze_path, BRONZE_SCHEMA, target_bytes))
    log(f"bronze compaction: {report.files_before} files before, {report.files_after} after")
    return report


def expire_bronze(
    spark: SparkSession, bronze_path: str, silver_path: str, as_of: datetime | None = None, keep_hours: float = 24, log=LOG.info
) -> int:
    """Remove bronze rows older than ``keep_hours`` before ``as_of`` whose event id silver holds.

    All others stay, so events that silver still lacks can be promoted later. Returns the number
    of rows removed. The files that held them no longer count and are listed by
    :func:`millstream.sources.rewrites.replaced_files`; storage is free once they are deleted.
    """
    prepare(spark)
    oldest = F.lit((as_of or now_utc()) - timedelta(hours=keep_hours)).cast("timestamp")
    promoted = read_table(spark, silver_path, SILVER_SCHEMA)
    removed = remove_rows(spark, bronze_path, BRONZE_SCHEMA, F.col("timestamp") < oldest, "event_id", promoted)
    log(f"bronze retention: {removed} rows removed")
    return removed

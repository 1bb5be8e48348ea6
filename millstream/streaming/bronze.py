"""Bronze ingest: topic messages to the hour-partitioned bronze table.

One typed row per message, repeats and broken messages included. The job is
stateless, so it scales with the topic's partitions and never shuffles. The
Parquet file sink and the checkpoint together append every message exactly
once, across stops and restarts; rows without a timestamp land in the null
hour partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millstream.functions.messages import calendar_parts, decode_messages
from millstream.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTS
from millstream.session import prepare
from millstream.sources.rewrites import current_rows
from millstream.streaming.control import await_batches


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Decode topic messages (batch or stream) into bronze rows."""
    return calendar_parts(decode_messages(messages)).select(*BRONZE_COLUMNS)


def start_bronze_ingest(
    spark: SparkSession,
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending decoded messages to the bronze table at ``bronze_path``.

    ``available_now`` runs until the messages available at start are consumed
    (in as many micro-batches as the source's limits allow); otherwise the
    query runs continuously, every ``processing_time`` if given.
    """
    prepare(spark)
    writer = (
        bronze_rows(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTS)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(bronze_path)


def ingest_bronze(
    spark: SparkSession,
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
) -> None:
    """Run the bronze ingest until caught up (or for ``stop_after_batches`` batches)."""
    await_batches(start_bronze_ingest(spark, messages, bronze_path, checkpoint), stop_after_batches)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table as the sink and later compactions committed it."""
    return current_rows(spark, bronze_path, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)

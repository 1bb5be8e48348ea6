"""Quarantine stream: set aside topic messages that cannot become silver rows.

A message is quarantined with the first reason that applies: ``not_object``
(not a UTF-8 JSON object), ``no_event_id``, ``no_machine_id`` or
``no_timestamp`` (after decoding). Bad readings, statuses or counts do not
quarantine. The stream is stateless and appends to its own table through a
file sink, exactly once across restarts, next to the bronze stream on the same
topic; every other message goes on to bronze untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from millstream.functions.messages import calendar_parts, decode_messages
from millstream.plans.quality import quarantine_reason
from millstream.schemas import MESSAGE_SCHEMA, PARTS
from millstream.session import prepare

QUARANTINE_SCHEMA = T.StructType(
    [
        *[MESSAGE_SCHEMA[c] for c in ("topic_partition", "topic_offset", "broker_ts")],
        T.StructField("reason", T.StringType()),
        MESSAGE_SCHEMA["value"],
    ]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages (batch or stream) that cannot become silver rows, with the reason."""
    decoded = decode_messages(messages, ["topic_partition", "topic_offset", "broker_ts", "value"], "is_object")
    return (
        decoded.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def start_quarantine(
    spark: SparkSession,
    messages: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append quarantined messages to ``quarantine_path``, partitioned by arrival hour."""
    prepare(spark)
    rows = quarantined(messages).withColumn("_arrival", F.col("broker_ts"))
    writer = (
        calendar_parts(rows, "_arrival")
        .drop("_arrival")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTS)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(quarantine_path)

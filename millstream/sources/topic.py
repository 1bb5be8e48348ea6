"""The machine event topic as batch and streaming DataFrames.

Every reader returns the same columns: ``topic``, ``topic_partition``,
``topic_offset``, ``broker_ts`` and the raw ``value`` bytes. Live topics are
read from Kafka; offline, a landing folder works the same way. It holds Parquet
files, as a topic archiver writes them, or text files with a message per line, as
:func:`publish` writes them.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstream.schemas import MESSAGE_SCHEMA
from millstream.sources.workspace import scratch_path

TOPIC = "machine_events"
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def kafka_options(bootstrap_servers: str, topic: str = TOPIC) -> dict[str, str]:
    """Options for subscribing to the topic, tolerating offsets lost to retention.

    Generous timeouts and reconnect backoff ride out broker restarts.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "failOnDataLoss": "false",
        "kafka.request.timeout.ms": "60000",
        "kafka.reconnect.backoff.ms": "1000",
        "kafka.reconnect.backoff.max.ms": "10000",
        "kafka.retry.backoff.ms": "500",
    }


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message columns."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A batch snapshot of the topic kept as Parquet."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    lines: bool = False,
) -> DataFrame:
    """Subscribe to the topic as a stream.

    Give ``kafka`` (see :func:`kafka_options`) for a live topic, or ``path`` for
    a landing folder of Parquet message files, or with ``lines`` of published text
    files. Published lines have no partition or offset and arrive when their file was
    written. The per-trigger limits bound the size of each micro-batch.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return from_kafka_columns(reader.load())
    if path is None:
        raise ValueError("give a landing folder path or Kafka options")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not lines:
        return reader.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)
    return reader.text(path).select(
        F.lit(TOPIC).alias("topic"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("bigint").alias("topic_offset"),
        F.col("_metadata.file_modification_time").alias("broker_ts"),
        F.col("value").cast("binary").alias("value"),
    )


# Ranges of time in a landing folder, and rows in each of its files, at most about so many.
LANDING_RANGES = 4
FILE_ROWS = 100_000


def land_rows(rows: DataFrame, folder: str, time: str) -> int:
    """Write rows into a new landing folder, range after range of ``time``.

    The rows are divided into ranges in one pass. Their files are then written one range after
    the other, so their modification times rise and a stream reads the ranges in this order. A
    range of many rows fills several files that are written and read side by side. Returns how
    many: a stream that takes so many files at a time gets a range in each micro-batch, and a
    long backlog makes its micro-batches larger, not more.
    """
    spark = rows.sparkSession
    files = max(1, math.ceil(rows.count() / LANDING_RANGES / FILE_ROWS))
    at = F.unix_micros(time)
    shares = [k / LANDING_RANGES for k in range(1, LANDING_RANGES)]
    cuts = sorted(set(rows.select(F.percentile_approx(at, shares)).first()[0] or []))
    limits = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    place = F.when(at.isNull(), F.lit(0)).otherwise(F.size(F.filter(limits, lambda c: c < at)))
    staged = scratch_path(spark, "ranges")
    rows.withColumn("_range", place).write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("_range").parquet(staged)
    schema = T.StructType([*rows.schema.fields, T.StructField("_range", T.IntegerType())])
    for number in range(len(cuts) + 1):
        own = spark.read.schema(schema).parquet(staged).where(F.col("_range") == number).drop("_range")
        own = own.repartition(files) if files > 1 else own.coalesce(1)
        own.write.mode("append").parquet(folder)
    return files


def land_topic(messages: DataFrame, folder: str) -> int:
    """Write topic messages into a landing folder by arrival time.

    A stream that reads as many files at a time as this returns consumes the
    topic in several micro-batches, oldest first.
    """
    return land_rows(messages.select(*MESSAGE_COLUMNS), folder, "broker_ts")


def publish(messages: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None):
    """Send a ``value`` column to the topic: Kafka when ``kafka`` is given, else text files."""
    if kafka is not None:
        (
            messages.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka["kafka.bootstrap.servers"])
            .option("topic", kafka.get("subscribe", TOPIC))
            .save()
        )
        return
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    messages.select("value").write.mode("errorifexists").text(path)

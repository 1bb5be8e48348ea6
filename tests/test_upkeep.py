"""Merging and expiring bronze files: no row is lost or repeated, also after interruptions and new batches."""

from collections import Counter

import pytest
from millstream.plans import tables as T
from millstream.plans.upkeep import compact_bronze
from millstream.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from millstream.sources import rewrites
from millstream.sources.topic import land_topic, topic_stream
from millstream.streaming.bronze import ingest_bronze, read_bronze


def counted(df):
    return Counter(map(str, df.select(*BRONZE_COLUMNS).collect()))


def files(spark, path):
    return {r.file for r in rewrites.live_files(spark, path).collect()}


def test_compaction_between_batches_of_the_stream(spark, small, tmp_path):
    land_topic(T.messages(spark, small), f"{tmp_path}/topic")
    bronze, checkpoint = f"{tmp_path}/bronze", f"{tmp_path}/checkpoint"
    messages = topic_stream(spark, path=f"{tmp_path}/topic", max_files_per_trigger=1)
    ingest_bronze(spark, messages, bronze, checkpoint, stop_after_batches=2)
    first = counted(read_bronze(spark, bronze))
    report = compact_bronze(spark, bronze)
    assert report.files_after < report.files_before
    assert report.files_after == len({name.rsplit("/", 1)[0].split("year=")[1] for name in files(spark, bronze)})
    assert counted(read_bronze(spark, bronze)) == first
    ingest_bronze(spark, messages, bronze, checkpoint)
    everything = counted(spark.read.schema(BRONZE_SCHEMA).parquet(bronze))
    assert counted(read_bronze(spark, bronze)) == everything and everything.total() > first.total()
    compact_bronze(spark, bronze)
    merged = files(spark, bronze)
    compact_bronze(spark, bronze)
    assert files(spark, bronze) == merged
    assert counted(read_bronze(spark, bronze)) == everything

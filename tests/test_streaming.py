"""Streaming jobs: the final tables equal the same computation done in batch."""

import datetime as dt

import pytest
from millstream.plans import tables as T
from millstream.schemas import MESSAGE_SCHEMA
from millstream.sources import topic
from tests.compare import assert_frames_close
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "odd"]


def _topic(spark, folder, values):
    """A topic snapshot of made-up messages, one a minute."""
    start = dt.datetime(2024, 1, 1)
    rows = [("t", 0, i, start + dt.timedelta(minutes=i), bytearray(v.encode())) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/machine_messages.parquet")
    T.machines(spark, tables_dir("sf0.001")).write.parquet(f"{folder}/machines.parquet")
    return str(folder)


def _event(event, time, status):
    return f'{{"event_id":"{event}","machine_id":"M1","timestamp":"2024-01-01T{time}Z","status":"{status}"}}'


def _upserted_lineages(monkeypatch, module):
    """How the rows come about that ``module`` upserts from now on."""
    lineages, upsert = [], module.create_or_upsert

    def noted(spark, path, source, *args, **kwargs):
        lineages.append(source._jdf.queryExecution().toRdd().toDebugString())
        return upsert(spark, path, source, *args, **kwargs)

    monkeypatch.setattr(module, "create_or_upsert", noted)
    return lineages


def test_a_long_backlog_makes_larger_batches_not_more(spark, small, monkeypatch, tmp_path):
    monkeypatch.setattr(topic, "FILE_ROWS", 100)
    messages = T.messages(spark, small)
    files = topic.land_topic(messages, str(tmp_path / "landing"))
    landed = spark.read.parquet(str(tmp_path / "landing"))
    assert files > 1 and len(landed.inputFiles()) == 4 * files
    assert_frames_close(landed, messages)

"""Message decoding and the topic reports, against a plain-Python decoder."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millstream.functions.messages import decode_messages, encode_event
from millstream.plans import tables as T
from tests import reference_decoder as ref
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]
HOUR = dt.timedelta(hours=1)


def _messages(spark, tables):
    rows = T.messages(spark, tables).collect()
    return [(r.topic_partition, r.topic_offset, r.broker_ts, r.value) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decoding_matches_plain_python(spark, folder):
    tables = tables_dir(folder)
    decoded = decode_messages(T.messages(spark, tables), keep=["topic_partition", "topic_offset", "value"])
    seen = 0
    for row in decoded.collect():
        expected = ref.decode(row.value)
        for f in ref.FIELDS:
            assert ref.same(row[f], expected[f]), (f, row[f], expected[f], bytes(row.value or b"")[:200])
        seen += 1
    assert seen > 0


def test_decoding_edge_messages(spark):
    # Hand-written messages covering each decoding rule (made up for the test).
    values = [
        b'{"event_id":"e1","machine_id":"MCH-0001","timestamp":"2024-01-01T00:10:00+00:00","temperature":70,"vibration":2,"energy_kw":3,"status":"OK","production_count":4}',
        b'{"event_id":"e5","machine_id":"MCH-0002","timestamp":"2024-01-01T00:30:00+01:00","temperature":null,"status":"OK","production_count":3}',
        b'{"event_id":"e6","machine_id":"MCH-0002","timestamp":"2024-01-01T00:20:00+00:00","temperature":"hot","vibration":1.5,"energy_kw":3}',
        b'{"event_id":"e8","timestamp":"nope","production_count":2.5}',
        b'{"event_id":"e9","timestamp":"2024-01-01T00:20:00","Temperature":50,"vibration":NaN,"production_count":3000000000}',
        b'{"event_id":"e10","timestamp":"2024-01-01 00:20:00Z"}',
        b'[{"event_id":"e11"}]',
        b'{"event_id": "\xff\xfe"}',
        b'{"event_id": "e12", "machine_id": "MC',
        b'{"event_id":"e13","temperature":"NaN","vibration":"Infinity","energy_kw":"-Infinity"}',
        b'{"event_id":true,"machine_id":{"a":1},"status":["FAILURE"],"temperature":4}',
        b'{"event_id":"e14","machine_id":"true","status":"{x}","timestamp":"2024-01-01T00:20:00Z\\n"}',
        b'{"event_id":"e15"} junk',
        b'{"event_id":"e16"},{"event_id":"e17"}',
        b' {"event_id":"e18"} ',
        b"{}",
        b"null",
        b"",
        b"not json",
    ]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary")
    for row, value in zip(decode_messages(df, keep=["value"]).collect(), values):
        expected = ref.decode(value)
        for f in ref.FIELDS:
            assert ref.same(row[f], expected[f]), (value, f, row[f], expected[f])
    by_id = {r.event_id: r for r in decode_messages(df).collect() if r.event_id}
    assert by_id["e5"].timestamp == dt.datetime(2023, 12, 31, 23, 30)
    assert by_id["e9"].timestamp == dt.datetime(2024, 1, 1, 0, 20)
    assert by_id["e9"].temperature is None and math.isnan(by_id["e9"].vibration)
    assert by_id["e9"].production_count is None and by_id["e8"].production_count is None
    assert by_id["e10"].timestamp is None and by_id["e8"].timestamp is None
    assert set(by_id) == {"e1", "e5", "e6", "e8", "e9", "e10", "e13", "e14", "e18"}


def test_encoding_keeps_nulls_and_nan(spark):
    # Made-up rows with a null and a NaN reading.
    rows = [("e1", "MCH-1", dt.datetime(2024, 1, 1, 0, 0, 0, 5), float("nan"), None, 1.0, None, None)]
    df = spark.createDataFrame(
        rows,
        "event_id string, machine_id string, timestamp timestamp, temperature double, vibration double, energy_kw double, status string, production_count int",
    )
    value = encode_event(df).first().value
    assert '"temperature":NaN' in value and '"vibration":null' in value and '"status":null' in value
    assert '"timestamp":"2024-01-01T00:00:00.000005+00:00"' in value
    back = decode_messages(encode_event(df).select(F.col("value").cast("binary").alias("value"))).first()
    assert math.isnan(back.temperature) and back.vibration is None


def test_text_that_closes_the_array_is_no_event(spark):
    # Made-up messages: an object, then text that would end a JSON array around it.
    values = [b'{"event_id":"e1"}] junk', b'{"event_id":"e2"}],[', b'{"event_id":"e3"},{"_end":"1"}]', b'{"event_id":"e4"}']
    rows = decode_messages(spark.createDataFrame([(bytearray(v),) for v in values], "value binary"), is_object="whole").collect()
    assert [(r.event_id, r.whole) for r in rows] == [(None, False), (None, False), (None, False), ("e4", True)]

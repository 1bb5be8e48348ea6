"""Hand-written messages through bronze, silver and gold, and the machine rules.

The messages are made up for the test: an exact duplicate, an alert, a
failure, an hour boundary, an offset that changes the year, a wrong type with
missing fields, an unknown machine with a lower-case status, an invalid twin,
a bad timestamp, a null id and a broken message.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millstream.functions.rules import classify_status, clamp_reading
from millstream.plans.silver import refresh_silver
from millstream.schemas import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_SCHEMA
from millstream.sources.tables import read_table, write_table
from millstream.streaming.bronze import bronze_rows

UTC = dt.timezone.utc
MESSAGES = [
    '{"event_id":"e1","machine_id":"MCH-0001","timestamp":"2024-01-01T00:10:00+00:00","temperature":70,"vibration":2,"energy_kw":3,"status":"OK","production_count":4}',
    '{"event_id":"e1","machine_id":"MCH-0001","timestamp":"2024-01-01T00:10:00+00:00","temperature":70,"vibration":2,"energy_kw":3,"status":"OK","production_count":4}',
    '{"event_id":"e2","machine_id":"MCH-0001","timestamp":"2024-01-01T00:40:00+00:00","temperature":95,"vibration":3,"energy_kw":4,"status":"ALERT","production_count":0}',
    '{"event_id":"e3","machine_id":"MCH-0001","timestamp":"2024-01-01T00:50:00+00:00","temperature":105,"vibration":4,"energy_kw":5,"status":"FAILURE","production_count":0}',
    '{"event_id":"e4","machine_id":"MCH-0001","timestamp":"2024-01-01T01:00:00+00:00","temperature":60,"vibration":1,"energy_kw":2,"status":"OK","production_count":5}',
    '{"event_id":"e5","machine_id":"MCH-0002","timestamp":"2024-01-01T00:30:00+01:00","temperature":null,"vibration":1,"energy_kw":2,"status":"OK","production_count":3}',
    '{"event_id":"e6","machine_id":"MCH-0002","timestamp":"2024-01-01T00:20:00+00:00","temperature":"hot","vibration":1.5,"energy_kw":3}',
    '{"event_id":"e7","machine_id":"MCH-0009","timestamp":"2024-01-01T00:15:00+00:00","temperature":50,"vibration":1,"energy_kw":1,"status":"failure","production_count":2}',
    '{"event_id":"e7","machine_id":null,"timestamp":"2024-01-01T00:16:00+00:00","temperature":50,"vibration":1,"energy_kw":1,"status":"OK","production_count":1}',
    '{"event_id":"e8","machine_id":"MCH-0002","timestamp":"nope","temperature":50,"vibration":1,"energy_kw":1,"status":"OK","production_count":1}',
    '{"event_id":null,"machine_id":"MCH-0002","timestamp":"2024-01-01T01:05:00+00:00","temperature":40,"vibration":1,"energy_kw":1,"status":"OK","production_count":1}',
    "not json",
]
EXPECTED_GOLD = {
    ("MCH-0001", 2024, 1, 1, 0): (90.0, 3.0, 4.0, 4, 1, 1, 1, 4 / 3),
    ("MCH-0001", 2024, 1, 1, 1): (60.0, 1.0, 2.0, 5, 0, 0, 1, 5.0),
    ("MCH-0002", 2023, 12, 31, 23): (None, 1.0, 2.0, 3, 0, 0, 1, 3.0),
    ("MCH-0002", 2024, 1, 1, 0): (None, 1.5, 3.0, None, 0, 0, 0, None),
    ("MCH-0009", 2024, 1, 1, 0): (50.0, 1.0, 1.0, 2, 0, 0, 0, 2.0),
}
AS_OF = dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC)


@pytest.fixture()
def lake(spark, tmp_path):
    messages = spark.createDataFrame([(bytearray(m.encode()),) for m in MESSAGES], "value binary")
    bronze = str(tmp_path / "bronze")
    write_table(bronze_rows(messages), bronze)
    return {"bronze": bronze, "silver": str(tmp_path / "silver"), "gold": str(tmp_path / "gold"), "root": tmp_path}


def _gold(spark, path):
    rows = read_table(spark, path, GOLD_SCHEMA).select(*GOLD_COLUMNS).collect()
    return {tuple(r[:5]): tuple(r[5:]) for r in rows}


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9) for x, y in zip(a, b))


def test_upsert_moves_a_row_out_of_its_hour(spark, lake):
    refresh_silver(spark, lake["bronze"], lake["silver"], AS_OF, hours=6)
    moved = '{"event_id":"e5","machine_id":"MCH-0002","timestamp":"2024-01-01T01:10:00+00:00","temperature":null,"vibration":1,"energy_kw":2,"status":"OK","production_count":3}'
    bronze2 = str(lake["root"] / "bronze2")
    write_table(bronze_rows(spark.createDataFrame([(bytearray(moved.encode()),)], "value binary")), bronze2)
    refresh_silver(spark, bronze2, lake["silver"], AS_OF, hours=6)
    refresh_silver(spark, bronze2, lake["silver"], AS_OF, hours=6)
    silver = read_table(spark, lake["silver"], SILVER_SCHEMA)
    assert silver.count() == 7
    assert silver.where("year = 2023").count() == 0
    assert silver.where("event_id = 'e5'").first().hour == 1


def test_status_thresholds(spark):
    rows = [(t, 1.0, 100.0, 4.0) for t in (90.0, 90.01, 100.0, 100.01)] + [
        (float("nan"), 1.0, 100.0, 4.0),
        (None, 5.0, 100.0, 4.0),
        (50.0, 1.0, None, 4.0),
    ]
    df = spark.createDataFrame(rows, "t double, v double, mt double, mv double")
    got = [r.s for r in df.select(classify_status(F.col("t"), F.col("v"), F.col("mt"), F.col("mv")).alias("s")).collect()]
    assert got == ["OK", "ALERT", "ALERT", "FAILURE", "OK", "FAILURE", None]


def test_clamp(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (200.0,), (None,), (float("nan"),)], "x double")
    got = [r.c for r in df.select(clamp_reading(F.col("x"), F.lit(100.0)).alias("c")).collect()]
    assert got[:4] == [0.0, 50.0, 130.0, None] and got[4] != got[4]

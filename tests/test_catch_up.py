"""Catching up on late events, the key index behind it, and bronze restored from a replay."""

import datetime as dt
import re

import pytest
from millstream.plans import tables as T
from millstream.sources.tables import read_table, upsert, write_table


ROWS = "k string, v int, year int, month int, day int, hour int"


def test_upserts_leave_hours_alone_that_a_key_has_left(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", 1, 2024, 1, 1, 0), ("b", 1, 2024, 1, 1, 0)], ROWS), path)

    def files(hour):
        return {f.name for f in (tmp_path / f"t/year=2024/month=1/day=1/hour={hour}").glob("*.parquet")}

    upsert(spark, path, spark.createDataFrame([("a", 2, 2024, 1, 1, 5)], ROWS), ["k"])
    left, held = files(0), files(5)
    upsert(spark, path, spark.createDataFrame([("a", 3, 2024, 1, 1, 5)], ROWS), ["k"])
    assert files(0) == left and files(5) != held
    assert sorted((r.k, r.v, r.hour) for r in read_table(spark, path).collect()) == [("a", 3, 5), ("b", 1, 0)]

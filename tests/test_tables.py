"""Table writes and upserts, the catalogue reader and topic options."""

import datetime as dt

from pyspark.sql import functions as F

from millstream.plans import tables as T
from millstream.schemas import MACHINE_SCHEMA
from millstream.sources.catalogue import read_machines
from millstream.sources.tables import create_or_upsert, read_table, upsert, write_table
from millstream.sources.topic import kafka_options
from tests.compare import assert_frames_close

SCHEMA = "k string, v int, note string, year int, month int, day int, hour int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_moves_and_keeps(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(
        _rows(spark, [("a", 1, "x", 2024, 1, 1, 0), ("b", 2, "x", 2024, 1, 1, 0), (None, 3, "x", 2024, 1, 1, 1)]),
        path,
    )
    source = _rows(spark, [("a", 10, "y", 2024, 1, 1, 2), ("c", 30, "y", 2024, 1, 1, 0), (None, 99, "y", 2024, 1, 1, 1)])
    upsert(spark, path, source.where(F.col("k").isNotNull()), ["k"])
    upsert(spark, path, source.where(F.col("k").isNotNull()), ["k"])
    got = sorted((r.k or "", r.v, r.hour) for r in read_table(spark, path).collect())
    assert got == [("", 3, 1), ("a", 10, 2), ("b", 2, 0), ("c", 30, 0)]


def test_upsert_empties_a_partition_whose_rows_moved(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(_rows(spark, [("a", 1, "x", 2024, 1, 1, 5)]), path)
    upsert(spark, path, _rows(spark, [("a", 2, "x", 2024, 1, 1, 6)]), ["k"])
    rows = read_table(spark, path).collect()
    assert [(r.k, r.v, r.hour) for r in rows] == [("a", 2, 6)]


def test_upsert_adds_new_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(_rows(spark, [("a", 1, "x", 2024, 1, 1, 0), ("b", 2, "x", 2024, 1, 1, 1)]), path)
    wider = _rows(spark, [("a", 5, "z", 2024, 1, 1, 0)]).withColumn("extra", F.lit("e"))
    upsert(spark, path, wider, ["k"])
    got = {r.k: r.extra for r in spark.read.option("mergeSchema", "true").parquet(path).collect()}
    assert got == {"a": "e", "b": None}


def test_create_or_upsert_creates_then_upserts(spark, tmp_path):
    path = str(tmp_path / "t")
    assert create_or_upsert(spark, path, _rows(spark, [("a", 1, "x", 2024, 1, 1, 0)]), ["k"])
    assert not create_or_upsert(spark, path, _rows(spark, [("a", 2, "x", 2024, 1, 1, 0)]), ["k"])
    assert [r.v for r in read_table(spark, path).collect()] == [2]


def test_catalogue_csv_reads_with_declared_schema(spark, small, tmp_path):
    machines = T.machines(spark, small)
    csv = str(tmp_path / "machines_csv")
    (
        machines.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(csv)
    )
    back = read_machines(spark, csv, fmt="csv")
    assert back.schema == MACHINE_SCHEMA
    assert_frames_close(back, machines)


def test_kafka_options_tolerate_lost_offsets():
    options = kafka_options("broker:9092")
    assert options["failOnDataLoss"] == "false"
    assert options["subscribe"] == "machine_events"
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert int(options["kafka.request.timeout.ms"]) == 60000


def test_processed_at_is_one_value_per_run(spark, small, tmp_path):
    from millstream.plans.silver import refresh_silver
    from millstream.sources.tables import table_path

    silver = str(tmp_path / "silver")
    at = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    refresh_silver(
        spark,
        table_path(small, "bronze_events"),
        silver,
        dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc),
        72,
        processed_at=at,
        prune_partitions=False,
    )
    stamps = {r.processed_at for r in read_table(spark, silver).select("processed_at").distinct().collect()}
    assert stamps == {dt.datetime(2030, 1, 1)}


def test_later_refreshes_keep_added_columns(spark, small, tmp_path):
    """An enriched refresh, then a second one and a plain one: kept rows stay as they are."""
    from millstream.plans.silver import refresh_silver
    from millstream.sources.tables import table_path

    silver, bronze = str(tmp_path / "silver"), table_path(small, "bronze_events")
    machines = T.machines(spark, small)
    end = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    refresh_silver(spark, bronze, silver, end, 24, machines=machines, prune_partitions=False)
    columns = ["event_id", "location", "model"]
    before = {tuple(r) for r in read_table(spark, silver).select(*columns).collect()}
    assert any(location for _, location, _ in before)
    for known in (machines, None):
        refresh_silver(spark, bronze, silver, end, 2, machines=known, prune_partitions=False)
        assert {tuple(r) for r in read_table(spark, silver).select(*columns).collect()} == before


def test_landing_files_follow_each_other_in_time(spark, small, tmp_path):
    import os

    from millstream.sources.topic import land_topic

    folder = str(tmp_path / "landing")
    messages = T.messages(spark, small)
    land_topic(messages, folder)
    assert spark.read.parquet(folder).count() == messages.count()
    files = sorted((f for f in os.listdir(folder) if f.endswith(".parquet")), key=lambda f: os.stat(f"{folder}/{f}").st_mtime_ns)
    spans = [spark.read.parquet(f"{folder}/{f}").agg(F.min("broker_ts"), F.max("broker_ts")).first() for f in files]
    assert len(files) >= 4
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_equal_readings_are_a_baseline(spark, tmp_path):
    """Three readings of 60.05 have a mean that is off by one rounding step."""
    from millstream.plans.timeseries import robust_sensor_baseline
    from millstream.schemas import SILVER_SCHEMA

    at = dt.datetime(2025, 1, 1)
    rows = [{"event_id": str(i), "machine_id": "M", "timestamp": at, "temperature": 60.05, "status": "OK"} for i in range(3)]
    spark.createDataFrame(rows, SILVER_SCHEMA).write.parquet(str(tmp_path / "silver_events.parquet"))
    assert [(r.machine_id, r.kept, r.removed) for r in robust_sensor_baseline(spark, str(tmp_path)).collect()] == [("M", 3, 0)]

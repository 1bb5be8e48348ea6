"""The command line runs the silver and gold jobs on paths."""

import json

from millstream.cli import _parser, run
from millstream.sources.tables import read_table, table_path


def test_silver_then_gold_from_the_command_line(spark, small, tmp_path):
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    args = _parser().parse_args(
        ["silver", "--bronze", table_path(small, "bronze_events"), "--silver", silver, "--all"]
    )
    report = run(args, spark)
    assert report["created"] and report["window_rows"] > 0
    args = _parser().parse_args(
        ["gold", "--silver", silver, "--gold", gold, "--as-of", "2025-01-01T14:30:00", "--hours", "1"]
    )
    report = run(args, spark)
    assert report["created"] and report["table_rows"] == read_table(spark, gold).count()
    json.dumps(report, default=str)


def test_bronze_stream_from_a_landing_folder(spark, small, tmp_path):
    from millstream.plans import tables as T
    from millstream.sources.topic import land_topic
    from millstream.streaming.bronze import bronze_rows
    from tests.compare import assert_frames_close

    landing = str(tmp_path / "landing")
    land_topic(T.messages(spark, small), landing)
    bronze = str(tmp_path / "bronze")
    args = _parser().parse_args(
        ["bronze", "--landing", landing, "--bronze", bronze, "--checkpoint", str(tmp_path / "chk"), "--available-now"]
    )
    run(args, spark)
    run(args, spark)
    from millstream.streaming.bronze import read_bronze

    assert_frames_close(read_bronze(spark, bronze), bronze_rows(T.messages(spark, small)))

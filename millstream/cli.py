"""Command line for the pipeline jobs, for ``spark-submit`` or ``python -m millstream``.

    millstream bronze --bronze PATH --checkpoint PATH (--kafka SERVERS | --landing PATH)
    millstream silver --bronze PATH --silver PATH [--as-of ISO] [--hours N] [--machines PATH]
    millstream gold --silver PATH --gold PATH [--as-of ISO] [--hours N] [--unaligned]
    millstream backfill-gold --silver PATH --gold PATH --first ISO --last ISO --progress PATH
    millstream silver-stream --bronze PATH --silver PATH --checkpoint PATH

Times are ISO-8601; without a zone they are taken as UTC. ``--as-of``
defaults to now.
"""

import argparse
import json
import logging
import sys
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import SparkSession

from millstream.operators.cleaning import utc


def _moment(text: str | None) -> datetime | None:
    return None if text is None else utc(datetime.fromisoformat(text))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millstream", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    bronze = jobs.add_parser("bronze", help="stream topic messages into the bronze table")
    bronze.add_argument("--bronze", required=True)
    bronze.add_argument("--checkpoint", required=True)
    source = bronze.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic")
    source.add_argument("--landing", help="landing folder of Parquet message files")
    bronze.add_argument("--topic", default="machine_events")
    bronze.add_argument("--available-now", action="store_true", help="stop once caught up")
    bronze.add_argument("--trigger", default=None, help='processing interval, e.g. "1 minute"')

    compact = jobs.add_parser("compact-bronze", help="merge the small files of the bronze table")
    compact.add_argument("--bronze", required=True)

    expire = jobs.add_parser("expire-bronze", help="remove old bronze rows that silver holds")
    expire.add_argument("--bronze", required=True)
    expire.add_argument("--silver", required=True)
    expire.add_argument("--as-of")
    expire.add_argument("--keep-hours", type=float, required=True)

    silver = jobs.add_parser("silver", help="clean recent bronze rows into silver")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--silver", required=True)
    silver.add_argument("--as-of")
    silver.add_argument("--hours", type=float, default=1.0)
    silver.add_argument("--all", action="store_true", help="promote all of bronze")
    silver.add_argument("--machines", help="machine catalogue to attach to silver rows")
    silver.add_argument("--machines-format", default="csv")

    gold = jobs.add_parser("gold", help="recompute hourly KPIs into gold")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--as-of")
    gold.add_argument("--hours", type=float, default=1.0)
    gold.add_argument("--unaligned", action="store_true", help="let partial windows replace hours")

    backfill = jobs.add_parser("backfill-gold", help="aligned gold refresh for every hour in a range")
    backfill.add_argument("--silver", required=True)
    backfill.add_argument("--gold", required=True)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)
    backfill.add_argument("--progress", required=True)

    stream = jobs.add_parser("silver-stream", help="upsert every bronze micro-batch into silver")
    stream.add_argument("--bronze", required=True)
    stream.add_argument("--silver", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--available-now", action="store_true")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one job and return what it reports."""
    if args.job == "bronze":
        from millstream.sources.topic import kafka_options, topic_stream
        from millstream.streaming.bronze import start_bronze_ingest
        from millstream.streaming.control import await_batches

        kafka = kafka_options(args.kafka, args.topic) if args.kafka else None
        messages = topic_stream(spark, path=args.landing, kafka=kafka)
        query = start_bronze_ingest(
            spark, messages, args.bronze, args.checkpoint, args.available_now, args.trigger
        )
        await_batches(query)
        return {"job": "bronze", "last_progress": query.lastProgress}
    if args.job == "compact-bronze":
        from millstream.plans.upkeep import compact_bronze

        return {"job": "compact-bronze", **asdict(compact_bronze(spark, args.bronze))}
    if args.job == "expire-bronze":
        from millstream.plans.upkeep import expire_bronze

        removed = expire_bronze(spark, args.bronze, args.silver, _moment(args.as_of), args.keep_hours)
        return {"job": "expire-bronze", "removed": removed}
    if args.job == "silver":
        from millstream.plans.silver import refresh_silver
        from millstream.sources.catalogue import read_machines

        machines = read_machines(spark, args.machines, args.machines_format) if args.machines else None
        hours = None if args.all else args.hours
        report = refresh_silver(spark, args.bronze, args.silver, _moment(args.as_of), hours, machines)
        return {"job": "silver", **asdict(report)}
    if args.job == "gold":
        from millstream.plans.gold import refresh_gold

        report = refresh_gold(
            spark, args.silver, args.gold, _moment(args.as_of), args.hours, not args.unaligned
        )
        return {"job": "gold", **asdict(report)}
    if args.job == "backfill-gold":
        from millstream.plans.gold import backfill_gold

        runs = backfill_gold(
            spark, args.silver, args.gold, _moment(args.first), _moment(args.last), args.progress
        )
        return {"job": "backfill-gold", "runs": runs}
    if args.job == "silver-stream":
        from millstream.schemas import BRONZE_SCHEMA
        from millstream.streaming.control import await_batches
        from millstream.streaming.silver import start_silver_upsert

        bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(args.bronze)
        query = start_silver_upsert(spark, bronze, args.silver, args.checkpoint, args.available_now)
        await_batches(query)
        return {"job": "silver-stream", "last_progress": query.lastProgress}
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"millstream-{args.job}").getOrCreate()
    print(json.dumps(run(args, spark), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())

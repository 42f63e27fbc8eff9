"""Command-line entry points: ``python -m swipeflow.cli <command> ...``.

Each command builds (or joins) a Spark session, runs one job with the paths
and endpoints given as arguments, and for streaming jobs blocks until the
query stops.  Database credentials come from ``REPORT_DB_USER`` and
``REPORT_DB_PASSWORD`` in the environment.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from swipeflow.operators import fraud_model as fm
from swipeflow.plans import loads, models
from swipeflow.schemas import FRAUD_LAKE_DDL, TOPIC_DELIMITED, TOPIC_JSON, TOPIC_SPACED
from swipeflow.sinks import jdbc
from swipeflow.sinks.topics import delimited_messages, export_messages, json_messages, publish_to_files, publish_to_kafka
from swipeflow.sources.files import read_exports, read_headered_csv, read_lake
from swipeflow.sources.topics import TopicSource
from swipeflow.operators.quality import validate_transactions, write_invalid_rows
from swipeflow.streaming import alerts, feeds
from swipeflow.streaming.quarantine import start_quarantine_stream


def _source(args, default_topic: str, starting: str = "earliest", fail_on_loss: bool = True) -> TopicSource:
    """The topic a command reads; ``starting`` and ``fail_on_loss`` hold unless the command line says otherwise."""
    place = {"brokers": args.brokers} if args.brokers else {"path": args.topic_path}
    return TopicSource(
        topics=(args.topic or default_topic,), starting_offsets=args.starting_offsets or starting,
        fail_on_data_loss=fail_on_loss if args.fail_on_data_loss is None else args.fail_on_data_loss,
        min_partitions=args.min_partitions, max_per_trigger=args.max_per_trigger, **place,
    )


def _stream_args(p: argparse.ArgumentParser, out_name: str) -> None:
    p.add_argument("--brokers", help="Kafka bootstrap servers")
    p.add_argument("--topic-path", help="folder of Kafka-shaped Parquet files, instead of a broker")
    p.add_argument("--topic")
    p.add_argument(out_name, required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=None, help='"availableNow", "once" or an interval like "5 seconds"')
    p.add_argument("--max-per-trigger", type=int, default=None)
    p.add_argument("--starting-offsets", help='where a new checkpoint starts: "earliest", "latest" or offsets in JSON')
    p.add_argument("--fail-on-data-loss", action=argparse.BooleanOptionalAction, default=None,
                   help="stop if the broker has dropped messages not yet read")
    p.add_argument("--min-partitions", type=int, help="read each batch in at least so many tasks")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job, and return 0 when it finishes."""
    parser = argparse.ArgumentParser(prog="swipeflow")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("clean-stream", help="stream JSON messages into the report lake")
    _stream_args(p, "--lake")
    p.add_argument("--partitioned", action="store_true")
    p.add_argument("--keep-unknown", action="store_true")

    for name, help_text in (("merchant-feed", "six-column merchant feed"),
                            ("delimited-feed", "14-column delimited feed"),
                            ("fraud-feed", "fraud-only feed of new messages"),
                            ("raw-archive", "archive payloads as text lines"),
                            ("fraud-alerts", "merge fraud alerts into a table"),
                            ("score-stream", "score messages with a stored model"),
                            ("quarantine", "set unreadable messages aside with their reason")):
        p = sub.add_parser(name, help=help_text)
        _stream_args(p, "--out")
        if name == "score-stream":
            p.add_argument("--model", required=True)
        if name == "merchant-feed":
            p.add_argument("--by-year", action="store_true", help="headerless files in one folder per year")

    p = sub.add_parser("publish", help="publish a headered CSV file as messages")
    p.add_argument("--csv", required=True)
    p.add_argument("--brokers")
    p.add_argument("--topic-path")
    p.add_argument("--topic")
    p.add_argument("--delimited", action="store_true")
    p.add_argument("--first-partition", type=int, default=0,
                   help="number of the first partition written to --topic-path; earlier runs must not have used it")

    p = sub.add_parser("publish-exports", help="publish CSV files or folders as JSON messages, each by its own header")
    p.add_argument("--csv", required=True, nargs="+")
    p.add_argument("--brokers")
    p.add_argument("--topic-path")
    p.add_argument("--topic", default=TOPIC_JSON)
    p.add_argument("--first-partition", type=int, default=0, help="as for publish")

    p = sub.add_parser("load-report", help="replace the report table with one period of the lake")
    p.add_argument("--lake", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="report")
    p.add_argument("--driver")
    p.add_argument("--year")
    p.add_argument("--month")
    p.add_argument("--text-period", action="store_true", help="compare year and month as text")
    p.add_argument("--partitioned", action="store_true")
    p.add_argument("--split-files", action="store_true",
                   help="read large files in many tasks; no value may hold a line break")

    p = sub.add_parser("replace-period", help="replace one period of the report table")
    p.add_argument("--lake", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="report")
    p.add_argument("--driver")
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--month", type=int, required=True)
    p.add_argument("--partitioned", action="store_true")

    p = sub.add_parser("compact", help="compact a headerless fraud lake into a separate folder")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--files", type=int, default=1)
    p.add_argument("--every", type=float, default=None, help="repeat every this many seconds")

    p = sub.add_parser("compact-report", help="merge each report-lake folder into one file")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("validate", help="write source rows that fail a format check to a folder")
    p.add_argument("--csv", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("train-model", help="train the fraud classifier on a headered CSV file")
    p.add_argument("--csv", required=True)
    p.add_argument("--model", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"swipeflow-{args.command}").getOrCreate()

    def period(v):
        """A period value as an integer, or as text with ``--text-period``."""
        if v is None or args.text_period:
            return v
        return int(v)

    query = None
    if args.command == "clean-stream":
        query = feeds.start_clean_stream(
            spark, _source(args, TOPIC_JSON, fail_on_loss=False), args.lake, args.checkpoint,
            keep_unknown=args.keep_unknown, partitioned=args.partitioned, trigger=args.trigger or "5 seconds")
    elif args.command == "merchant-feed":
        query = feeds.start_merchant_feed(spark, _source(args, TOPIC_SPACED), args.out, args.checkpoint,
                                          trigger=args.trigger, by_year=args.by_year)
    elif args.command == "delimited-feed":
        query = feeds.start_delimited_feed(spark, _source(args, TOPIC_DELIMITED), args.out, args.checkpoint,
                                           trigger=args.trigger or "1 second")
    elif args.command == "fraud-feed":
        query = feeds.start_fraud_feed(spark, _source(args, TOPIC_JSON, starting="latest"), args.out,
                                       args.checkpoint, trigger=args.trigger or "1 second")
    elif args.command == "raw-archive":
        query = feeds.start_raw_archive(spark, _source(args, TOPIC_JSON), args.out, args.checkpoint,
                                        trigger=args.trigger)
    elif args.command == "fraud-alerts":
        query = alerts.start_alert_merge(spark, _source(args, TOPIC_JSON), args.out, args.checkpoint,
                                         trigger=args.trigger)
    elif args.command == "score-stream":
        query = models.start_scoring_stream(spark, _source(args, TOPIC_JSON), args.model, args.out,
                                            args.checkpoint, trigger=args.trigger)
    elif args.command == "quarantine":
        query = start_quarantine_stream(spark, _source(args, TOPIC_JSON), args.out, args.checkpoint,
                                        trigger=args.trigger)
    elif args.command == "validate":
        write_invalid_rows(validate_transactions(read_headered_csv(spark, args.csv)), args.out)
    elif args.command in ("publish", "publish-exports"):
        if args.command == "publish-exports":
            messages = export_messages(read_exports(spark, args.csv), args.topic)
        else:
            rows = read_headered_csv(spark, args.csv)
            topic = args.topic or (TOPIC_DELIMITED if args.delimited else TOPIC_JSON)
            messages = delimited_messages(rows, topic) if args.delimited else json_messages(rows, topic)
        if args.brokers:
            publish_to_kafka(messages, args.brokers)
        else:
            publish_to_files(messages, args.topic_path, first_partition=args.first_partition)
    elif args.command == "load-report":
        target = jdbc.JdbcTable.from_env(args.url, args.table, args.driver)
        loads.load_report_from_lake(spark, args.lake, target, period(args.year), period(args.month),
                                    partitioned=args.partitioned, preview=True, multi_line=not args.split_files)
    elif args.command == "replace-period":
        target = jdbc.JdbcTable.from_env(args.url, args.table, args.driver)
        lines = read_lake(spark, args.lake, partition_columns=("Year", "Month") if args.partitioned else ())
        loads.replace_report_period(spark, lines, target, args.year, args.month)
    elif args.command == "compact":
        while True:
            loads.compact_csv_folder(spark, args.source, args.target, FRAUD_LAKE_DDL, files=args.files)
            if not args.every:
                break
            time.sleep(args.every)
    elif args.command == "compact-report":
        loads.compact_report_lake_folder(spark, args.source, args.target)
    elif args.command == "train-model":
        fm.save_model(fm.train_fraud_model(read_headered_csv(spark, args.csv)), args.model)

    if query is not None:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the streaming report suite.

    python -m postflow report-suite --bootstrap-servers broker:9092 --topic posts.raw \\
        --output /shared/reports --checkpoints /shared/checkpoints

Reads the posts topic from Kafka (or ``--landed-path``, a folder of landed Kafka records),
starts one stream per report and blocks; the first report that fails stops the others and its
error ends the program. ``--sink`` chooses CSV folders, the console or Kafka topics.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postflow.operators import reports as R
from postflow.operators.posts import flatten_messages
from postflow.operators.windows import SlidingWindow
from postflow.plans.streams import REPORT_COLUMNS, console_sink, csv_sink, kafka_sink, start_suite
from postflow.sources.topic import read_kafka_stream, read_landed_topic_stream
from postflow.streaming.runner import supervise


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="postflow")
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("report-suite", help="run the streaming report suite")
    source = suite.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")
    source.add_argument("--landed-path", help="folder of landed Kafka records (Parquet)")
    suite.add_argument("--topic", default="posts.raw")
    suite.add_argument("--starting-offsets", default="latest")
    suite.add_argument("--max-offsets-per-trigger", type=int)
    suite.add_argument("--min-partitions", type=int, help="split Kafka offset ranges over at least this many tasks")
    suite.add_argument("--sink", choices=("csv", "console", "kafka"), default="csv")
    suite.add_argument("--output", help="root of the per-report CSV folders")
    suite.add_argument("--publish-to", help="bootstrap servers of the report topics, if not those of the posts")
    suite.add_argument("--checkpoints", required=True, help="root of the per-report checkpoints")
    suite.add_argument("--reports", default=",".join(R.STREAM_SUITE))
    suite.add_argument("--window", default="5 minutes")
    suite.add_argument("--slide", default="1 minute")
    suite.add_argument("--watermark", default="5 minutes")
    suite.add_argument("--min-reposts", type=int, default=0)
    suite.add_argument("--viral-reposts", type=int, default=100)
    suite.add_argument("--min-favorites", type=int, default=50)
    suite.add_argument("--influence-followers", type=int, default=300)
    suite.add_argument("--trigger", help="processing-time trigger, such as '130 seconds'")
    suite.add_argument("--available-now", action="store_true", help="work off the present input and stop")
    args = parser.parse_args(argv)
    args.publish_to = args.publish_to or args.bootstrap_servers
    if args.sink == "csv" and not args.output:
        parser.error("CSV reports need --output")
    if args.sink == "kafka" and not args.publish_to:
        parser.error("Kafka reports need --publish-to")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("postflow-report-suite").getOrCreate()
    if args.bootstrap_servers:
        records = read_kafka_stream(
            spark, args.bootstrap_servers, args.topic, args.starting_offsets,
            args.max_offsets_per_trigger, args.min_partitions,
        )
    else:
        records = read_landed_topic_stream(spark, args.landed_path)
    posts = flatten_messages(records, REPORT_COLUMNS, ())
    settings = R.SuiteSettings(
        min_reposts=args.min_reposts,
        viral_reposts=args.viral_reposts,
        min_favorites=args.min_favorites,
        influence_followers=args.influence_followers,
        window=SlidingWindow(args.window, args.slide, args.watermark),
    )
    names = [n.strip() for n in args.reports.split(",") if n.strip()]
    if args.sink == "csv":
        sink = csv_sink(args.output, args.checkpoints)
    elif args.sink == "console":
        sink = console_sink(args.checkpoints)
    else:
        sink = kafka_sink(args.publish_to, args.checkpoints)
    queries = start_suite(
        spark, posts, names, sink, settings,
        available_now=args.available_now, processing_time=args.trigger,
    )
    supervise(spark, queries)


if __name__ == "__main__":
    main()

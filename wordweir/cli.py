"""Count words in message streams, relay messages, and look after consumer offsets."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordweir import jobs, maintenance
from wordweir.errors import WordweirError
from wordweir.functions.keys import LAYOUTS
from wordweir.plans.catalog import QUERIES
from wordweir.schemas import STORE_ENTRY_SCHEMA
from wordweir.session import build_session
from wordweir.sinks.services import RedisService, ZooKeeperService
from wordweir.sinks.tables import Table, TableSet
from wordweir.sources.broker import BrokerSource
from wordweir.sources.messages import LogSource
from wordweir.sources.tables import read_stores, read_table
from wordweir.streaming.job import LONG_INTERVAL, SHORT_INTERVAL

Command = Callable[[SparkSession, Namespace], DataFrame]

_SERVICES = {"key": RedisService, "path": ZooKeeperService}


def batch_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the words within each batch."""
    settings = _build_consumer_settings(spark, args)
    return jobs.run_batch_counts(
        spark, output=args.output, subscribed_at=args.subscribed_at, **settings
    ).result()


def running_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a checkpointed running total for every word."""
    settings = _build_consumer_settings(spark, args) | {
        "checkpoint": args.checkpoint,
        "subscribed_at": args.subscribed_at,
    }
    return jobs.run_cumulative_counts(spark, output=args.output, **settings).result()


def relay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pass message values to an output, then commit their offsets."""
    settings = _build_consumer_settings(spark, args)
    service = args.publish and partial(_SERVICES[args.layout], args.publish)
    return jobs.relay(
        spark,
        output=args.output,
        layout=LAYOUTS[args.layout],
        service=service,
        **settings,
    ).records()


def durable_counters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add word counts to durable counters, committed together with the offsets."""
    settings = _build_consumer_settings(spark, args)
    service = args.publish and partial(RedisService, args.publish)
    return jobs.count_durably(
        spark, store_location=args.output, service=service, **settings
    ).entries()


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy topics from their oldest messages into a table."""
    return jobs.archive(spark, output=args.output, **_build_stream_settings(args))


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the words of each topic over a whole stored log."""
    counts = maintenance.backfill_counts(
        read_table(spark, args.data, "message_log"), args.output
    )
    _print_output_paths(spark, args.output, maintenance.TOPIC_TOTALS_TABLE)
    return counts


def migrate_offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a flat store that also holds the offsets of the hierarchical one."""
    flat, tree = read_stores(spark, args.data)
    report = maintenance.migrate_offsets(tree, flat, args.output)
    _print_output_paths(spark, args.output, maintenance.FLAT_STORE_TABLE)
    return report


def reset_offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write both stores with every subscription moved to a point in time."""
    subscriptions = read_table(spark, args.data, "subscriptions")
    log = read_table(spark, args.data, "message_log")
    report = maintenance.reset_offsets(
        subscriptions, log, *read_stores(spark, args.data), args.time, args.output
    )
    _print_output_paths(
        spark, args.output, maintenance.FLAT_STORE_TABLE, maintenance.TREE_STORE_TABLE
    )
    return report


def move_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the log with offsets that restart at zero, and both stores translated to match."""
    log = read_table(spark, args.data, "message_log")
    report = maintenance.migrate_log(log, *read_stores(spark, args.data), args.output)
    _print_output_paths(
        spark,
        args.output,
        maintenance.MIGRATED_LOG_TABLE,
        maintenance.FLAT_STORE_TABLE,
        maintenance.TREE_STORE_TABLE,
    )
    return report


def rewind_counters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the flat store with a group's counters and offsets rolled back to a point in time."""
    log = read_table(spark, args.data, "message_log")
    flat = read_table(spark, args.data, "kv_entries")
    report = maintenance.rewind_counters(
        log, flat, args.group, args.topic, args.time, args.output
    )
    _print_output_paths(spark, args.output, maintenance.FLAT_STORE_TABLE)
    return report


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="wordweir", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    stale = commands.add_parser(
        "stale-folders", help="List the data folders that a location no longer needs."
    )
    stale.add_argument("location")
    stale.add_argument(
        "--keep",
        type=_positive,
        default=100,
        help="newest commits to stay readable (%(default)s)",
    )

    def add(run: Command) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        command.set_defaults(run=run)
        return command

    def add_stream(run: Command) -> ArgumentParser:
        command = add(run)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--log", metavar="PATH", help="a message log in Parquet")
        source.add_argument(
            "--brokers", metavar="HOSTS", help="Kafka bootstrap servers"
        )
        pairs = {"type": _pair, "action": "append", "default": []}
        command.add_argument(
            "--partitions",
            metavar="TOPIC=N",
            help="needed by a group that reads brokers",
            **pairs,
        )
        command.add_argument(
            "--broker-option",
            metavar="NAME=VALUE",
            help="passed to the Kafka connector",
            **pairs,
        )
        command.add_argument(
            "--topic", required=True, action="append", help="may be given several times"
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the job keeps its tables",
        )
        command.add_argument(
            "--live", action="store_true", help="keep running after the backlog"
        )
        return command

    def add_consumer(run: Command, interval: int) -> ArgumentParser:
        command = add_stream(run)
        command.add_argument("--group", required=True)
        command.add_argument(
            "--stored", metavar="PATH", help="a store snapshot in Parquet to start from"
        )
        command.add_argument(
            "--interval",
            type=_positive,
            default=interval,
            help="seconds per batch (%(default)s)",
        )
        return command

    def add_maintenance(run: Command) -> ArgumentParser:
        command = add(run)
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        command.add_argument(
            "--output", required=True, metavar="FOLDER", help="where the new tables go"
        )
        return command

    per_batch = add_consumer(batch_counts, SHORT_INTERVAL)
    running = add_consumer(running_counts, LONG_INTERVAL)
    running.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where totals and progress are saved",
    )
    for command in (per_batch, running):
        command.add_argument(
            "--subscribed-at",
            type=_time,
            help="where partitions without an offset start (now)",
        )

    relaying = add_consumer(relay, SHORT_INTERVAL)
    relaying.add_argument(
        "--layout",
        choices=LAYOUTS,
        required=True,
        help="how offsets are named in the store",
    )
    relaying.add_argument(
        "--publish",
        metavar="ADDRESS",
        help="a Redis URL (layout key) or ZooKeeper hosts (path)",
    )
    add_consumer(durable_counters, SHORT_INTERVAL).add_argument(
        "--publish", metavar="URL", help="a Redis URL"
    )

    add_stream(archive)
    add_maintenance(backfill)
    add_maintenance(migrate_offsets)
    add_maintenance(move_log)
    add_maintenance(reset_offsets).add_argument("--time", type=_time, required=True)
    rewinding = add_maintenance(rewind_counters)
    rewinding.add_argument("--time", type=_time, required=True)
    rewinding.add_argument("--group", required=True)
    rewinding.add_argument("--topic", required=True)

    querying = add(query)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command, and show or export its result."""
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(
                f"{name:28}{inspect.getdoc(function).splitlines()[0]}".replace("``", "")
            )
        return
    spark = SparkSession.getActiveSession() or build_session(f"wordweir {args.command}")
    if args.command == "stale-folders":
        for folder in TableSet(spark, args.location).stale_folders(args.keep):
            print(folder)
        return
    try:
        result = args.run(spark, args)
    except (WordweirError, AnalysisException) as error:
        sys.exit(f"wordweir: {error}")
    if args.export:
        result.write.parquet(args.export)
    else:
        result.show(truncate=60)


def _build_stream_settings(args: Namespace) -> dict:
    counts = {topic: int(count) for topic, count in args.partitions}
    source = (
        LogSource(args.log)
        if args.log
        else BrokerSource(args.brokers, counts, dict(args.broker_option))
    )
    return {"source": source, "topics": args.topic, "live": args.live}


def _build_consumer_settings(spark: SparkSession, args: Namespace) -> dict:
    stored = (
        spark.read.schema(STORE_ENTRY_SCHEMA).parquet(args.stored)
        if args.stored
        else None
    )
    return _build_stream_settings(args) | {
        "group": args.group,
        "interval": args.interval,
        "stored": stored,
    }


def _print_output_paths(spark: SparkSession, location: str, *tables: Table) -> None:
    snapshot = TableSet(spark, location).snapshot()
    for table in tables:
        print(f"wrote {table.name} to", *snapshot.folders(table))


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a whole number of at least 1, not {text!r}")
    return int(text)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value

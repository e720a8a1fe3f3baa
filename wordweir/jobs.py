"""End-to-end jobs. Each processes the backlog and returns, or runs until stopped if ``live=True``.

Rerunning a job with the same locations resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wordweir.functions.keys import KEY_LAYOUT, PATH_LAYOUT, OffsetKeyLayout
from wordweir.sinks.preview import ShowFn, show_on_console
from wordweir.sinks.services import ConnectionFactory, StoreReplicator
from wordweir.sources.messages import MessageSource, get_reader_name
from wordweir.streaming.batch_counts import BatchCounts
from wordweir.streaming.consumers import Consumer, DurableCounters, Relay
from wordweir.streaming.groups import GroupOffsets
from wordweir.streaming.job import LONG_INTERVAL, SHORT_INTERVAL, MessageJob
from wordweir.streaming.outputs import ARCHIVE, FanOut
from wordweir.streaming.totals import RunningTotals


def run_batch_counts(
    spark: SparkSession,
    source: MessageSource,
    *,
    group: str,
    topics: Sequence[str],
    output: str,
    interval: int = SHORT_INTERVAL,
    stored: DataFrame | None = None,
    subscribed_at: datetime | None = None,
    show: ShowFn | None = show_on_console,
    live: bool = False,
) -> BatchCounts:
    """Subscribe as a consumer group and count words per batch. See ``subscribe`` for the starting offsets."""
    job = BatchCounts(spark, output, interval, show)
    stream_df = subscribe(job, source, group, topics, stored, subscribed_at)
    job.run(stream_df, live=live, reader=get_reader_name(source, topics))
    return job


def run_cumulative_counts(
    spark: SparkSession,
    source: MessageSource,
    *,
    group: str,
    topics: Sequence[str],
    checkpoint: str,
    output: str,
    interval: int = LONG_INTERVAL,
    stored: DataFrame | None = None,
    subscribed_at: datetime | None = None,
    show: ShowFn | None = show_on_console,
    live: bool = False,
) -> RunningTotals:
    """Subscribe as a consumer group and maintain a checkpointed running total for every word."""
    job = RunningTotals(spark, checkpoint, output, interval=interval, show=show)
    stream_df = subscribe(job.intake, source, group, topics, stored, subscribed_at)
    job.run(stream_df, live=live, reader=get_reader_name(source, topics))
    return job


def relay(
    spark: SparkSession,
    source: MessageSource,
    *,
    group: str,
    topics: Sequence[str] | None,
    output: str,
    layout: OffsetKeyLayout,
    interval: int = SHORT_INTERVAL,
    stored: DataFrame | None = None,
    service: ConnectionFactory | None = None,
    live: bool = False,
) -> Relay:
    """Write every message value to the plain Parquet folder ``<output>/records``, then commit the offsets.

    ``stored`` provides the initial entries of the job's store; it is read on the first run only.
    Committed offsets are also published to ``service``, if one is given.
    """
    job = Relay(spark, output, group, topics, layout, interval)
    _consume(job, source, stored, service, live)
    return job


def count_durably(
    spark: SparkSession,
    source: MessageSource,
    *,
    group: str,
    topics: Sequence[str] | None,
    store_location: str,
    interval: int = SHORT_INTERVAL,
    stored: DataFrame | None = None,
    service: ConnectionFactory | None = None,
    live: bool = False,
) -> DurableCounters:
    """Add word counts to the counters of a flat store, committing them together with the group's offsets.

    ``stored`` provides the initial entries of the store; it is read on the first run only.
    Committed counters and offsets are also published to ``service``, if one is given.
    """
    job = DurableCounters(spark, store_location, group, topics, KEY_LAYOUT, interval)
    _consume(job, source, stored, service, live)
    return job


def archive(
    spark: SparkSession,
    source: MessageSource,
    *,
    topics: Sequence[str],
    output: str,
    live: bool = False,
) -> DataFrame:
    """Archive topics from their earliest retained offsets to a table partitioned by topic, and return the table."""
    job = FanOut(spark, output, [ARCHIVE])
    job.run(
        source.open(spark, topics), live=live, reader=get_reader_name(source, topics)
    )
    return job.read(ARCHIVE)


def _consume(
    job: Consumer,
    source: MessageSource,
    stored: DataFrame | None,
    service: ConnectionFactory | None,
    live: bool,
) -> None:
    if service is not None:
        replicator = StoreReplicator(job.tables, service)
        replicator.sync()
        job.after_commit.append(replicator.sync)
    job.consume(source, stored, live=live)


def subscribe(
    job: MessageJob,
    source: MessageSource,
    group: str,
    topics: Sequence[str],
    stored: DataFrame | None,
    subscribed_at: datetime | None,
) -> DataFrame:
    """Configure ``job`` to track a group's offsets in a hierarchical store, and return the group's input stream.

    The store is initialized from ``stored``, which is read on the first run only. Partitions with a stored
    offset resume from it. All others start at ``subscribed_at``, which defaults to the time of the first run.
    """
    job.offsets = GroupOffsets(job.tables, group, topics, PATH_LAYOUT)
    return job.offsets.subscribe(source, stored, subscribed_at)

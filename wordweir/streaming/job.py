"""The two base classes for all streaming jobs.

Terminology: a *batch* is a fixed arrival-time interval, identified by ``batch_id``.
A *trigger* is one Spark micro-batch, which may cover part of a batch or a backlog of thousands of batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordweir.errors import IncompatibleLocationError
from wordweir.functions.clock import to_batch_id
from wordweir.operators.bitmaps import chunk_end_offset
from wordweir.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from wordweir.session import alongside, cached
from wordweir.sinks.tables import Snapshot, TableSet, Transaction
from wordweir.streaming import receipts
from wordweir.streaming.groups import GroupOffsets

# Default batch intervals in seconds: short for relays and per-batch counts, long for running totals.
SHORT_INTERVAL = 5
LONG_INTERVAL = 10


def with_trigger(
    writer: DataStreamWriter, interval: int, live: bool
) -> DataStreamWriter:
    """Trigger every ``interval`` seconds if ``live``; otherwise process the available data and stop."""
    return (
        writer.trigger(processingTime=f"{interval} seconds")
        if live
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for jobs that apply each trigger of a stream to the tables under ``location``."""

    # Attributes that the persisted tables depend on, which must not change between runs.
    fixed_settings: tuple[str, ...] = ("interval",)

    def __init__(
        self, spark: SparkSession, location: str, interval: int = SHORT_INTERVAL
    ):
        self.spark = spark
        self.tables = TableSet(spark, location)
        self.interval = interval

    def start(
        self, stream_df: DataFrame, *, live: bool = False, reader: str = "main"
    ) -> StreamingQuery:
        """Start a streaming query on ``stream_df``.

        ``reader`` names the checkpoint that tracks read progress. Use a separate name for each input
        stream, for example a backfill that feeds the same job.
        """
        self.begin()
        writer = self.narrow(stream_df).writeStream.foreachBatch(
            lambda trigger_df, _: self.process(trigger_df)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.tables.location}/readers/{reader}"
        )
        return with_trigger(writer, self.interval, live).start()

    def run(
        self, stream_df: DataFrame, *, live: bool = False, reader: str = "main"
    ) -> None:
        """Like ``start``, but block until the query terminates."""
        query = self.start(stream_df, live=live, reader=reader)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def begin(self) -> Transaction:
        """Begin a transaction that records this job as the owner of the location."""
        transaction = self.tables.begin()
        transaction.notes["job"] = self._check_location(transaction)
        return transaction

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Filter rows and prune columns early enough for pushdown to the source scan."""
        return stream_df

    @abstractmethod
    def process(self, trigger_df: DataFrame) -> None:
        """Process one trigger's rows. Implementations must be idempotent."""

    def _check_location(self, snapshot: Snapshot) -> str:
        settings = ", ".join(
            f"{name}={attrgetter(name)(self)!r}" for name in self.fixed_settings
        )
        job_signature = f"{type(self).__name__}({settings})"
        if snapshot.notes.get("job", job_signature) != job_signature:
            raise IncompatibleLocationError(
                f"{self.tables.location} belongs to {snapshot.notes['job']}, not to {job_signature}"
            )
        return job_signature


class MicroBatch:
    """A trigger's unprocessed messages, with a ``batch_id`` on every row.

    ``messages`` is deduplicated. ``rows`` may contain duplicates, and avoids a shuffle where they do not affect
    the result. ``is_first`` is true if the job has not ingested any messages yet.
    """

    def __init__(
        self, messages: DataFrame, rows: DataFrame, interval: int, is_first: bool
    ):
        batch_id = to_batch_id("arrived_at", interval)
        self.messages = messages.withColumn("batch_id", batch_id)
        self.rows = rows.withColumn("batch_id", batch_id)
        self.is_first = is_first

    @cached_property
    def batches(self) -> range:
        """The range of batch IDs from the earliest message to the latest, inclusive."""
        min_batch_id, max_batch_id = self.rows.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        return range(min_batch_id, max_batch_id + 1)


class MessageJob(StreamJob):
    """Base class for jobs that process every message exactly once.

    Results are committed atomically with the receipts for their input messages. Duplicates, replayed
    triggers and a lost Spark checkpoint therefore have no effect, and late data is never dropped.

    The ``before_commit`` and ``after_commit`` hooks are called with each trigger's transaction, for example
    to validate or publish its results. An exception in a hook stops the job. A job that reads for a consumer
    group has ``offsets``, which advance in the same commit and so never get ahead of its results.
    """

    # The columns ``apply`` needs besides the message ID and arrival time, and whether it makes multiple passes.
    reads: tuple[str, ...] = ("msg_value",)
    rereads_messages = False

    def __init__(
        self, spark: SparkSession, location: str, interval: int = SHORT_INTERVAL
    ):
        super().__init__(spark, location, interval)
        self.offsets: GroupOffsets | None = None
        self.before_commit: list[Callable[[Transaction], None]] = []
        self.after_commit: list[Callable[[Transaction], None]] = []

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *MESSAGE_ID_COLUMNS,
            "arrived_at",
            *self.reads,
            *{receipts.TIMESTAMP_COLUMN}.intersection(stream_df.columns),
        )

    def process(self, trigger_df: DataFrame) -> None:
        transaction = self.begin()
        if transaction.has(receipts.RECEIPTS_TABLE):
            with cached(trigger_df), cached(
                receipts.filter_unacknowledged(trigger_df, transaction)
            ) as messages:
                self._take_in(messages, messages, transaction)
        elif self.rereads_messages:
            with cached(trigger_df.distinct()) as messages:
                self._take_in(messages, messages, transaction)
        else:
            # With no receipts to look up, rescanning the source to build them is cheaper than caching it.
            self._take_in(trigger_df.distinct(), trigger_df, transaction)

    @abstractmethod
    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        """Write the updates for the new messages. Not called if the trigger has no new messages."""

    def announce(self, micro_batch: MicroBatch, snapshot: Snapshot) -> None:
        """Hook called after a micro-batch's results are committed."""

    def _take_in(
        self, messages: DataFrame, rows: DataFrame, transaction: Transaction
    ) -> None:
        if rows.isEmpty():
            return
        micro_batch = MicroBatch(
            messages,
            rows,
            self.interval,
            is_first=not transaction.has(receipts.RECEIPTS_TABLE),
        )
        with alongside(self.spark, lambda: self._record_progress(rows, transaction)):
            self.apply(micro_batch, transaction)
        for hook in self.before_commit:
            hook(transaction)
        transaction.commit()
        self.announce(micro_batch, transaction)
        for hook in self.after_commit:
            hook(transaction)

    def _record_progress(self, rows: DataFrame, transaction: Transaction) -> None:
        new_receipts = receipts.acknowledge(rows, transaction)
        if self.offsets:
            self.offsets.advance(
                new_receipts.groupBy(*PARTITION_COLUMNS).agg(
                    F.max(chunk_end_offset()).alias("next_offset")
                ),
                transaction,
            )

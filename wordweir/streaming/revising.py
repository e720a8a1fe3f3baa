"""Base classes for jobs whose results depend on batch order.

A late message changes the results for its own batch and for later ones, so each trigger recomputes from its
earliest batch onward. With on-time input, that is only the latest batch. In a backlog, however, each file may
span the entire time range, so recomputation is deferred and runs once after the backlog has been read.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import LONG_INTERVAL, MicroBatch, MessageJob, StreamJob


class DeferringJob(StreamJob):
    """Base class for jobs that can defer work while ``run`` reads a backlog spanning multiple triggers."""

    _backlog_began_at: int | None = None

    def run(
        self, stream_df: DataFrame, *, live: bool = False, reader: str = "main"
    ) -> None:
        self._finish_deferred()
        self._backlog_began_at = None if live else self.tables.version()
        try:
            super().run(stream_df, live=live, reader=reader)
        finally:
            self._backlog_began_at = None
        self._finish_deferred()

    def defer(self, batches: range, transaction: Transaction) -> bool:
        """Return whether to defer these batches and, if so, record their range in the transaction metadata."""
        if self._backlog_began_at in (None, transaction.version):
            return False
        start, stop = transaction.notes.get("deferred", (batches.start, batches.stop))
        transaction.notes["deferred"] = min(start, batches.start), max(
            stop, batches.stop
        )
        return True

    @abstractmethod
    def catch_up(self, batches: range, transaction: Transaction) -> None:
        """Process the deferred batches."""

    def _finish_deferred(self) -> None:
        transaction = self.begin()
        if "deferred" in transaction.notes:
            self.catch_up(range(*transaction.notes.pop("deferred")), transaction)
            transaction.commit()


class RevisingJob(DeferringJob, MessageJob):
    """Aggregate new messages by batch and update the results, staging deferred aggregates in ``pending``."""

    pending: Table

    def __init__(
        self, spark: SparkSession, location: str, interval: int = LONG_INTERVAL
    ):
        super().__init__(spark, location, interval)

    @abstractmethod
    def summarize(self, messages: DataFrame) -> DataFrame:
        """Return per-batch partial aggregates of the messages, matching the schema of ``pending``."""

    @abstractmethod
    def revise(
        self, aggregates: DataFrame, batches: range, transaction: Transaction
    ) -> None:
        """Update the results with the partial aggregates of new messages, which fall within ``batches``."""

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        aggregates = self.summarize(micro_batch.messages)
        if self.defer(micro_batch.batches, transaction):
            transaction.append(self.pending, aggregates)
        else:
            self.revise(aggregates, micro_batch.batches, transaction)

    def catch_up(self, batches: range, transaction: Transaction) -> None:
        self.revise(transaction.read(self.pending), batches, transaction)
        transaction.clear(self.pending)

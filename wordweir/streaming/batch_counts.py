"""Per-batch and sliding-window word counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.operators.counts import compute_sliding_window_counts, top_words
from wordweir.operators.keyed import make_key_filter
from wordweir.sinks.preview import ShowFn, show_leaderboards
from wordweir.sinks.tables import Snapshot, Transaction
from wordweir.streaming.job import SHORT_INTERVAL, MicroBatch, MessageJob
from wordweir.streaming.outputs import BATCH_COUNTS, TOPIC_COUNTS, FanOut


class BatchCounts(MessageJob):
    """Counts words per batch and displays the most frequent. Counts do not accumulate across batches."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        interval: int = SHORT_INTERVAL,
        show: ShowFn | None = None,
    ):
        super().__init__(spark, location, interval)
        self.show = show

    def result(self) -> DataFrame:
        """Return the committed counts by batch and word."""
        return self.tables.read(BATCH_COUNTS.table)

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        transaction.append(
            BATCH_COUNTS.table, BATCH_COUNTS.action(micro_batch.messages)
        )

    def announce(self, micro_batch: MicroBatch, snapshot: Snapshot) -> None:
        """Display the top words of each batch this micro-batch updated, including counts from earlier triggers."""

        def filter_affected_batches(counts_df: DataFrame) -> DataFrame:
            in_range = F.col("batch_id").between(
                micro_batch.batches[0], micro_batch.batches[-1]
            )
            return make_key_filter(micro_batch.rows.select("batch_id"))(
                counts_df.filter(in_range)
            )

        if self.show:
            counts_df = snapshot.read(
                BATCH_COUNTS.table,
                None if micro_batch.is_first else filter_affected_batches,
            )
            show_leaderboards(top_words(counts_df, ["batch_id"]), "batch", self.show)


class SlidingCounts(FanOut):
    """Counts words per topic over windows of ``length`` seconds that slide every ``step`` seconds.

    Counts are stored per batch of ``gcd(length, step)`` seconds to avoid duplicating them across windows.
    """

    def __init__(self, spark: SparkSession, location: str, length: int, step: int):
        if not 0 < step <= length:
            raise ValueError(
                f"the step must lie between one second and the window's length, not at {step}"
            )
        super().__init__(spark, location, [TOPIC_COUNTS], math.gcd(length, step))
        self.length = length
        self.step = step

    def result(self) -> DataFrame:
        """Return the counts for all windows so far, including those still open."""
        return compute_sliding_window_counts(
            self.read(TOPIC_COUNTS), self.interval, self.length, self.step
        )

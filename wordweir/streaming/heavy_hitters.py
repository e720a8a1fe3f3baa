"""Find the most frequent words in a stream using fixed-size state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.operators.counts import count_words
from wordweir.operators.keyed import reduce_by_key
from wordweir.session import cached
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import LONG_INTERVAL, MicroBatch, MessageJob

CANDIDATES_TABLE = Table("candidates", "word STRING, cnt BIGINT")


class HeavyHitters(MessageJob):
    """Finds every word with a relative frequency of at least ``1 / one_in``, using ``2 * one_in + 1`` counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): add a micro-batch's
    counts to the candidates, keep the top counters, and decrement them all by the smallest retained count. The sum
    of the decrements bounds the error and stays below half the reporting threshold, regardless of message order.
    """

    fixed_settings = ("one_in",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        one_in: int,
        interval: int = LONG_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.one_in = one_in
        self.capacity = 2 * one_in + 1

    def result(self) -> DataFrame:
        """Return the frequent words with an upper-bound count (``estimate``) and the exact ``total_words``."""
        snapshot = self.tables.snapshot()
        total_words = snapshot.notes.get("total_words", 0)
        estimates_df = snapshot.read(CANDIDATES_TABLE).select(
            "word",
            F.lit(total_words).cast("long").alias("total_words"),
            (F.col("cnt") + snapshot.notes.get("earlier_cuts", 0)).alias("estimate"),
        )
        return estimates_df.filter(F.col("estimate") >= -(-total_words // self.one_in))

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        metadata = transaction.notes
        # The previous micro-batch's decrement is deferred until now to avoid writing the candidates twice.
        decrement = metadata.get("pending_cut", 0)
        previous_df = (
            transaction.read(CANDIDATES_TABLE)
            .filter(F.col("cnt") > decrement)
            .withColumn("cnt", F.col("cnt") - decrement)
        )
        with cached(count_words(micro_batch.messages)) as incoming_df:
            metadata["total_words"] = (
                metadata.get("total_words", 0)
                + incoming_df.agg(F.zeroifnull(F.sum("cnt"))).first()[0]
            )
            counts_df = reduce_by_key(
                incoming_df.unionByName(previous_df), ["word"], cnt=F.sum
            )
            candidates_df = transaction.replace(
                CANDIDATES_TABLE,
                counts_df.orderBy(F.desc("cnt"), "word").limit(self.capacity),
            )
        num_candidates, min_count = candidates_df.agg(
            F.count("*"), F.min("cnt")
        ).first()
        metadata["earlier_cuts"] = metadata.get("earlier_cuts", 0) + decrement
        metadata["pending_cut"] = min_count if num_candidates == self.capacity else 0

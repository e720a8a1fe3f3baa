"""Running word totals that expire after a period of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.operators.keyed import reduce_by_key
from wordweir.operators.running import merge_sessions
from wordweir.session import cached
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import LONG_INTERVAL
from wordweir.streaming.outputs import BATCH_COUNTS
from wordweir.streaming.revising import RevisingJob


def _apply_session_retractions(spells: DataFrame) -> DataFrame:
    """Sum counts per session and drop sessions canceled by a retraction (the same row with a negated count)."""
    return reduce_by_key(
        spells, ["word", "first_batch_id", "last_batch_id"], cnt=F.sum
    ).filter(F.col("cnt") != 0)


class ExpiringTotals(RevisingJob):
    """Running totals with bounded state: a word idle for ``idle_batches`` expires and later restarts from zero."""

    LIVE = Table(
        "live_totals",
        "word STRING, first_batch_id BIGINT, last_batch_id BIGINT, cnt BIGINT",
    )
    RETIRED = Table("retired_totals", LIVE.schema, merge=_apply_session_retractions)
    pending = BATCH_COUNTS.table
    fixed_settings = ("interval", "idle_batches")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        idle_batches: int,
        interval: int = LONG_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.idle_batches = idle_batches

    def result(self) -> DataFrame:
        """Return active and expired totals, distinguished by the ``retired`` flag."""
        snapshot = self.tables.snapshot()
        active_df = snapshot.read(self.LIVE).withColumn("retired", F.lit(False))
        return active_df.unionByName(
            snapshot.read(self.RETIRED).withColumn("retired", F.lit(True))
        )

    def summarize(self, messages_df: DataFrame) -> DataFrame:
        return BATCH_COUNTS.action(messages_df)

    def revise(
        self, counts_df: DataFrame, batches: range, transaction: Transaction
    ) -> None:
        latest_batch_id = max(
            batches[-1], transaction.notes.get("newest_batch", batches[-1])
        )
        # Late data may show that an expired word was still active, so reopen any session it could extend.
        cutoff_batch_id = batches.start - self.idle_batches
        reopened_df = transaction.read(self.RETIRED).filter(
            F.col("last_batch_id") >= cutoff_batch_id
        )
        incoming_df = counts_df.select("word", "batch_id", "batch_id", "cnt")
        sessions_df = merge_sessions(
            transaction.read(self.LIVE).union(reopened_df).union(incoming_df),
            self.idle_batches,
        )
        with cached(sessions_df):
            is_idle = F.col("last_batch_id") <= latest_batch_id - self.idle_batches
            retractions_df = reopened_df.withColumn("cnt", -F.col("cnt"))
            transaction.append(
                self.RETIRED,
                _apply_session_retractions(
                    sessions_df.filter(is_idle).unionByName(retractions_df)
                ),
            )
            transaction.replace(self.LIVE, sessions_df.filter(~is_idle))
        transaction.notes["newest_batch"] = latest_batch_id

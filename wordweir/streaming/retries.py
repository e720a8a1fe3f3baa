"""Word counts with producer retries counted separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.clock import MICROS_PER_SECOND
from wordweir.operators.keyed import make_key_filter, make_reducer
from wordweir.operators.retries import (
    compute_retry_increments,
    count_without_retries,
    send_slots,
)
from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import SHORT_INTERVAL
from wordweir.streaming.revising import RevisingJob

_SEND_KEY_SCHEMA = "sent_at TIMESTAMP, digest_high BIGINT, digest_low BIGINT"
_EXAMPLE_SCHEMA = "partition_id INT, msg_offset BIGINT"
SLOTS_TABLE = Table(
    "send_slots",
    f"{_SEND_KEY_SCHEMA}, messages BIGINT, first BIGINT, last BIGINT, example STRUCT<{_EXAMPLE_SCHEMA}>",
)
RETRIES_TABLE = Table(
    "retried_sends", f"{_SEND_KEY_SCHEMA}, {_EXAMPLE_SCHEMA}, retries BIGINT"
)
COUNTS_TABLE = Table(
    "retry_free_counts",
    "topic STRING, word STRING, cnt BIGINT, retry_cnt BIGINT",
    merge=make_reducer(["topic", "word"], cnt=F.sum, retry_cnt=F.sum),
)


class RetryFreeCounts(RevisingJob):
    """Count words, treating a message as a retry if an identical one arrived at most ``gap`` seconds earlier.

    Past messages are stored as digests without their text, and each trigger looks up only its own digests.
    Backlog files may overlap in time, so they are checked for retries together in a single pass.
    """

    fixed_settings = ("gap",)
    reads = ("msg_key", "msg_value", "sent_at")
    rereads_messages = True
    pending = Table("pending_messages", MESSAGE_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap: int,
        interval: int = SHORT_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.gap = gap

    def result(self) -> DataFrame:
        """Return counts per topic and word for original messages (``cnt``) and retries (``retry_cnt``)."""
        return self.tables.read(COUNTS_TABLE)

    def summarize(self, messages: DataFrame) -> DataFrame:
        return messages

    def revise(
        self, messages: DataFrame, batches: range, transaction: Transaction
    ) -> None:
        start_micros = (batches.start * self.interval - self.gap) * MICROS_PER_SECOND
        end_micros = (batches.stop * self.interval + self.gap) * MICROS_PER_SECOND
        in_retry_window = (F.col("last") >= start_micros) & (
            F.col("first") <= end_micros
        )
        new_slots = transaction.append(SLOTS_TABLE, send_slots(messages, self.gap))
        snapshot = self.tables.snapshot()
        existing_slots = snapshot.read(
            SLOTS_TABLE,
            lambda df: make_key_filter(new_slots.select("digest_high"))(
                df.filter(in_retry_window)
            ),
        )
        retries = transaction.replace(
            RETRIES_TABLE, compute_retry_increments(new_slots, existing_slots, self.gap)
        )
        transaction.append(COUNTS_TABLE, count_without_retries(messages, retries))

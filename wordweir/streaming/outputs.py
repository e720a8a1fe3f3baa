"""Outputs to which each message contributes independently, and the job that writes them.

Each trigger appends partial results. When a batch spans several triggers, the table's ``merge`` step combines
them on read, so no watermark is needed to delay results or drop late data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordweir.functions.clock import batch_start, minute_start
from wordweir.functions.text import word_total
from wordweir.operators.counts import count_words, explode_words
from wordweir.operators.keyed import make_reducer
from wordweir.operators.ranges import get_consumed_ranges
from wordweir.schemas import PARTITION_COLUMNS
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import SHORT_INTERVAL, MicroBatch, MessageJob


@dataclass(frozen=True)
class Output:
    """A target table, the transform that derives its rows from new messages, and the required input columns."""

    table: Table
    action: Callable[[DataFrame], DataFrame]
    reads: tuple[str, ...] = ("msg_value",)


class FanOut(MessageJob):
    """Write multiple outputs in the given order and commit them atomically to keep them consistent."""

    fixed_settings = ("interval", "table_names")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        outputs: Sequence[Output],
        interval: int = SHORT_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.outputs = outputs
        self.table_names = sorted(output.table.name for output in outputs)
        self.reads = tuple(
            dict.fromkeys(name for output in outputs for name in output.reads)
        )
        self.rereads_messages = len(outputs) > 1

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        for output in self.outputs:
            transaction.append(output.table, output.action(micro_batch.messages))

    def read(self, output: Output) -> DataFrame:
        """Read an output's table as of the latest commit."""
        return self.tables.read(output.table)


def drain_to_output(
    stream_df: DataFrame, output: Output, location: str, interval: int = SHORT_INTERVAL
) -> DataFrame:
    """Process all available stream data into one output and return the contents of its table."""
    job = FanOut(stream_df.sparkSession, location, [output], interval)
    job.run(stream_df)
    return job.read(output)


_MESSAGE_ID_SCHEMA = "topic STRING, partition_id INT, msg_offset BIGINT"

ARCHIVE = Output(
    Table(
        "archive",
        f"{_MESSAGE_ID_SCHEMA}, msg_key STRING, msg_value STRING, arrived_at TIMESTAMP",
        partition_by=("topic",),
        shared=True,
    ),
    lambda messages: messages,
    reads=("msg_key", "msg_value"),
)

RECORDS = Output(
    Table(
        "records",
        f"batch_id BIGINT, {_MESSAGE_ID_SCHEMA}, msg_value STRING",
        shared=True,
    ),
    lambda messages: messages,
)

KEYED_RECORDS = Output(
    Table(
        "keyed_records",
        f"{_MESSAGE_ID_SCHEMA}, msg_key STRING, msg_value STRING",
        shared=True,
    ),
    lambda messages: messages,
    reads=("msg_key", "msg_value"),
)

BATCH_COUNTS = Output(
    Table(
        "batch_counts",
        "batch_id BIGINT, word STRING, cnt BIGINT",
        merge=make_reducer(["batch_id", "word"], cnt=F.sum),
    ),
    lambda messages: count_words(messages, "batch_id"),
)

TOPIC_COUNTS = Output(
    Table(
        "topic_counts",
        "topic STRING, batch_id BIGINT, word STRING, cnt BIGINT",
        merge=make_reducer(["topic", "batch_id", "word"], cnt=F.sum),
    ),
    lambda messages: count_words(messages, "topic", "batch_id"),
)

PARTITION_COUNTS = Output(
    Table(
        "partition_counts",
        "batch_id BIGINT, topic STRING, partition_id INT, word STRING, cnt BIGINT",
        merge=make_reducer(["batch_id", *PARTITION_COLUMNS, "word"], cnt=F.sum),
        sort_by=("batch_id", *PARTITION_COLUMNS),
    ),
    lambda messages: count_words(messages, "batch_id", *PARTITION_COLUMNS),
)

RANGES = Output(
    Table(
        "ranges",
        "batch_id BIGINT, topic STRING, partition_id INT, from_offset BIGINT, until_offset BIGINT, messages BIGINT",
        merge=make_reducer(
            ["batch_id", *PARTITION_COLUMNS],
            from_offset=F.min,
            until_offset=F.max,
            messages=F.sum,
        ),
    ),
    lambda messages: get_consumed_ranges(messages, "batch_id"),
    reads=(),
)

BATCH_LOAD = Output(
    Table(
        "batch_load",
        "topic STRING, batch_id BIGINT, messages BIGINT, words BIGINT",
        merge=make_reducer(["topic", "batch_id"], messages=F.sum, words=F.sum),
    ),
    lambda messages: messages.groupBy("topic", "batch_id").agg(
        F.count("*").alias("messages"), F.sum(word_total("msg_value")).alias("words")
    ),
)


def get_partition_counts(
    counts: DataFrame, batch_id: int, topic: str, partition_id: int
) -> DataFrame:
    """Return all word counts for a partition and batch. ``PARTITION_COUNTS`` files are sorted for this lookup."""
    predicate = (
        (F.col("batch_id") == batch_id)
        & (F.col("topic") == topic)
        & (F.col("partition_id") == partition_id)
    )
    return counts.filter(predicate).select("word", "cnt")


def build_batch_ledger(batch_load: DataFrame, interval: int) -> DataFrame:
    """Return ``BATCH_LOAD`` rows with each batch's start time and the number of empty batches just before it."""
    prev_batch_id = F.lag("batch_id").over(
        Window.partitionBy("topic").orderBy("batch_id")
    )
    return batch_load.select(
        "topic",
        "batch_id",
        batch_start("batch_id", interval).alias("batch_start"),
        "messages",
        "words",
        F.zeroifnull(F.col("batch_id") - prev_batch_id - 1).alias("skipped_before"),
    )


def build_event_time_outputs(lateness: int) -> tuple[Output, Output]:
    """Build an output of word counts per event-time minute and a side output of late messages.

    A message is late if it arrives ``lateness`` seconds or more after the start of that minute. This uses its
    own arrival time instead of a watermark, so one producer's clock skew cannot make others' messages late.
    """

    def with_event_minute(messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "minute_start", minute_start(F.coalesce("sent_at", "arrived_at"))
        )

    def is_late() -> Column:
        return F.unix_seconds("arrived_at") - F.unix_seconds("minute_start") >= lateness

    def count_words_by_minute(messages: DataFrame) -> DataFrame:
        words = explode_words(
            with_event_minute(messages),
            "topic",
            "minute_start",
            is_late().alias("late"),
        )
        return words.groupBy(*group_keys).agg(
            F.count_if(~F.col("late")).alias("cnt"),
            F.count_if("late").alias("late_cnt"),
        )

    group_keys = ["topic", "minute_start", "word"]
    counts_table = Table(
        "sent_time_counts",
        "topic STRING, minute_start TIMESTAMP, word STRING, cnt BIGINT, late_cnt BIGINT",
        merge=make_reducer(group_keys, cnt=F.sum, late_cnt=F.sum),
    )
    late_table = Table(
        "late_messages",
        f"{ARCHIVE.table.schema}, sent_at TIMESTAMP, minute_start TIMESTAMP",
        shared=True,
    )
    return (
        Output(counts_table, count_words_by_minute, reads=("msg_value", "sent_at")),
        Output(
            late_table,
            lambda messages: with_event_minute(messages).filter(is_late()),
            reads=("msg_key", "msg_value", "sent_at"),
        ),
    )

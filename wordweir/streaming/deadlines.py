"""Monitor the message and commit streams for messages that miss their commit deadline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.clock import SECONDS_PER_MINUTE
from wordweir.operators.commits import deadline_misses
from wordweir.operators.keyed import make_key_filter, make_upsert_merge
from wordweir.schemas import GROUP_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.revising import DeferringJob

# Union of message and commit events; ``second`` is the event time in epoch seconds.
EVENTS_TABLE = Table(
    "events",
    "second BIGINT, topic STRING, partition_id INT, msg_offset BIGINT, arrived_at TIMESTAMP, "
    "group_id STRING, from_offset BIGINT, until_offset BIGINT, committed_at TIMESTAMP, kind STRING",
    partition_by=("kind",),
    sort_by=("second",),
)
DEADLINE_MISSES_TABLE = Table(
    "deadline_misses",
    "group_id STRING, topic STRING, minute BIGINT, owed BIGINT, missed BIGINT, version BIGINT",
    merge=make_upsert_merge(["group_id", "topic", "minute"]),
)
# The (topic, minute) pairs whose report rows need to be recomputed.
AFFECTED_MINUTES_TABLE = Table(
    "affected_minutes", "topic STRING, minute BIGINT", merge=lambda df: df.distinct()
)


def union_event_streams(messages_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Union messages and commits into the event stream consumed by ``CommitDeadlineMonitor``."""
    message_events_df = messages_df.select(
        *MESSAGE_ID_COLUMNS,
        "arrived_at",
        F.unix_seconds("arrived_at").alias("second"),
        F.lit("message").alias("kind"),
    )
    commit_events_df = commits_df.select(
        *GROUP_PARTITION_COLUMNS, "from_offset", "until_offset", "committed_at"
    ).withColumns({"second": F.unix_seconds("committed_at"), "kind": F.lit("commit")})
    return message_events_df.unionByName(commit_events_df, allowMissingColumns=True)


class CommitDeadlineMonitor(DeferringJob):
    """Reports the messages not committed within ``deadline`` seconds, per subscription and minute.

    A message counts as missed until its commit is seen. Each trigger recomputes the minutes its events can affect,
    so either stream may stall indefinitely; a watermarked join would drop the late data after a stall.
    """

    fixed_settings = ("deadline",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        subscriptions: DataFrame,
        deadline: int,
    ):
        super().__init__(spark, location, SECONDS_PER_MINUTE)
        self.subscriptions = subscriptions
        self.deadline = deadline

    def result(self) -> DataFrame:
        """Return the report as of the latest commit."""
        minute_start = F.timestamp_seconds(F.col("minute") * SECONDS_PER_MINUTE).alias(
            "minute_start"
        )
        return self.tables.read(DEADLINE_MISSES_TABLE).select(
            "group_id", "topic", minute_start, "owed", "missed"
        )

    def process(self, batch_df: DataFrame) -> None:
        if batch_df.isEmpty():
            return
        transaction = self.begin()
        events_df = transaction.append(EVENTS_TABLE, batch_df.distinct())
        margin_seconds = F.when(F.col("kind") == "commit", self.deadline).otherwise(0)
        minutes = F.sequence(
            _to_minute(F.col("second") - margin_seconds),
            _to_minute(F.col("second") + margin_seconds),
        )
        affected_df = transaction.append(
            AFFECTED_MINUTES_TABLE,
            events_df.select("topic", F.explode(minutes).alias("minute")).distinct(),
        )
        first_minute, last_minute = affected_df.agg(
            F.min("minute"), F.max("minute")
        ).first()
        if not self.defer(range(first_minute, last_minute + 1), transaction):
            self.catch_up(range(first_minute, last_minute + 1), transaction)
        transaction.commit()

    def catch_up(self, batches: range, transaction: Transaction) -> None:
        def read_events(kind: str, margin_minutes: int) -> DataFrame:
            minutes = F.explode(
                F.sequence(
                    F.col("minute") - margin_minutes, F.col("minute") + margin_minutes
                )
            )
            keys_df = transaction.read(AFFECTED_MINUTES_TABLE).select(
                "topic", minutes.alias("minute")
            )
            in_range = F.col("second").between(
                (batches.start - margin_minutes) * SECONDS_PER_MINUTE,
                (batches.stop + margin_minutes) * SECONDS_PER_MINUTE - 1,
            )
            events_df = transaction.read(EVENTS_TABLE).filter(
                (F.col("kind") == kind) & in_range
            )
            return make_key_filter(keys_df)(
                events_df.withColumn("minute", _to_minute(F.col("second")))
            ).drop("minute")

        messages_df = read_events("message", 0)
        commits_df = read_events("commit", -(-self.deadline // SECONDS_PER_MINUTE))
        report_df = deadline_misses(
            messages_df, commits_df, self.subscriptions, self.deadline
        )
        transaction.append(
            DEADLINE_MISSES_TABLE,
            report_df.withColumn("version", F.lit(transaction.version)),
        )
        transaction.clear(AFFECTED_MINUTES_TABLE)


def _to_minute(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / SECONDS_PER_MINUTE)

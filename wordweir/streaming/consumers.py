"""Consumer group jobs that store their offsets alongside their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.keys import KEY_LAYOUT, OffsetKeyLayout
from wordweir.operators.keyed import reduce_by_key
from wordweir.schemas import GROUP_PARTITION_COLUMNS
from wordweir.sinks import store
from wordweir.sinks.tables import Transaction
from wordweir.sources.messages import MessageSource, get_reader_name
from wordweir.streaming.groups import GroupOffsets
from wordweir.streaming.job import SHORT_INTERVAL, MicroBatch, MessageJob, StreamJob
from wordweir.streaming.outputs import PARTITION_COUNTS, RECORDS


class Consumer(MessageJob):
    """Commits each micro-batch's offsets atomically with its output, once the output has been written."""

    fixed_settings = ("interval", "group", "offsets.layout.name")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        group: str,
        topics: Sequence[str] | None = None,
        layout: OffsetKeyLayout = KEY_LAYOUT,
        interval: int = SHORT_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.group = group
        self.offsets = GroupOffsets(self.tables, group, topics, layout)

    def consume(
        self,
        source: MessageSource,
        seed_df: DataFrame | None = None,
        *,
        live: bool = False,
    ) -> None:
        """Run the job from the stored offsets. A new store is first seeded from ``seed_df``."""
        self.run(
            self.offsets.resume(source, seed_df),
            live=live,
            reader=get_reader_name(source, self.offsets.topics),
        )

    def entries(self, prefix: str = "") -> DataFrame:
        """Return the store entries as of the latest commit."""
        return self.offsets.entries(prefix)


class Relay(Consumer):
    """Forwards every message value to the output, including nulls."""

    @property
    def output_folder(self) -> str:
        """Plain Parquet directory with each committed message exactly once. Safe to read while the job runs."""
        return self.tables.shared_folder(RECORDS.table.name)

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        transaction.append(RECORDS.table, micro_batch.messages)

    def records(self) -> DataFrame:
        """Return the committed output, one row per message."""
        return self.tables.read(RECORDS.table)


class DurableCounters(Consumer):
    """Increments the store's word counters and records the increments per partition and batch."""

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        increments_df = transaction.append(
            PARTITION_COUNTS.table, PARTITION_COUNTS.action(micro_batch.messages)
        )
        store.increment_counters(
            transaction, reduce_by_key(increments_df, ["word"], cnt=F.sum)
        )

    def partition_counts(self) -> DataFrame:
        """Return the committed increments by batch, partition and word."""
        return self.tables.read(PARTITION_COUNTS.table)


class CommitApplier(StreamJob):
    """Upserts a log of offset commits into a store, keeping the highest ``commit_id`` regardless of arrival order."""

    fixed_settings = ("layout.name",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: OffsetKeyLayout,
        interval: int = SHORT_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.layout = layout

    def entries(self) -> DataFrame:
        """Return the store entries as of the latest commit."""
        return store.entries(self.tables.snapshot())

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("layout") == self.layout.name).select(
            *GROUP_PARTITION_COLUMNS,
            F.col("until_offset").alias("next_offset"),
            F.col("commit_id").alias("sequence"),
        )

    def process(self, batch_df: DataFrame) -> None:
        if batch_df.isEmpty():
            return
        transaction = self.begin()
        store.upsert_offsets(transaction, batch_df, self.layout)
        transaction.commit()

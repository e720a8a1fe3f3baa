"""Consumer group offsets, stored alongside the consuming job's output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.keys import COUNTER_PREFIX, KEY_LAYOUT, OffsetKeyLayout
from wordweir.operators.keyed import reduce_by_key
from wordweir.operators.offsets import load_positions, filter_group_offset_entries
from wordweir.schemas import PARTITION_COLUMNS
from wordweir.session import broadcast_if_small
from wordweir.sinks import store
from wordweir.sinks.tables import TableSet, Transaction
from wordweir.sources.messages import MessageSource


class GroupOffsets:
    """Tracks the offsets of ``group`` in ``topics`` (all if None), committed atomically with the job's output."""

    def __init__(
        self,
        tables: TableSet,
        group: str,
        topics: Sequence[str] | None,
        layout: OffsetKeyLayout,
    ):
        if layout.group_prefix(group).startswith(COUNTER_PREFIX):
            raise ValueError(
                f"the offsets of group {group!r} could not be told from word counters"
            )
        self.tables = tables
        self.group = group
        self.topics = topics
        self.layout = layout

    def entries(self, prefix: str = "") -> DataFrame:
        """Return the store entries as of the latest commit. Another job can resume from these alone."""
        return store.entries(self.tables.snapshot(), prefix)

    def positions(self) -> DataFrame:
        """Return the group's stored offsets. Raises MalformedStoreError if any is invalid."""
        committed_df = filter_group_offset_entries(
            self.tables.read(store.OFFSETS_TABLE), self.layout, self.group, self.topics
        ).dropna()
        offsets_df = committed_df.select(*PARTITION_COLUMNS, "next_offset").unionByName(
            self._checked(self.tables.read(store.SEED_TABLE))
        )
        return broadcast_if_small(
            reduce_by_key(offsets_df, PARTITION_COLUMNS, next_offset=F.max)
        )

    def resume(
        self, source: MessageSource, seed_df: DataFrame | None = None
    ) -> DataFrame:
        """Open the stream at the stored offsets. Partitions without an offset are read from the beginning.

        A new store is first seeded from ``seed_df``.
        """
        return source.open(self.tables.spark, self.topics, self._start(source, seed_df))

    def subscribe(
        self, source: MessageSource, seed_df: DataFrame | None, since: datetime | None
    ) -> DataFrame:
        """Open the stream like ``resume``, but start partitions without an offset at timestamp ``since``.

        ``since`` defaults to the job's first start time, which is persisted so that a restart skips no messages.
        """
        positions = self._start(source, seed_df)
        if since is None:
            if "subscribed_at" not in self.tables.snapshot().notes:
                self.tables.publish(
                    {}, subscribed_at=datetime.now(timezone.utc).isoformat()
                )
            since = datetime.fromisoformat(
                self.tables.snapshot().notes["subscribed_at"]
            )
        return source.open(self.tables.spark, self.topics, positions, since)

    def advance(self, positions: DataFrame, transaction: Transaction) -> None:
        """Upsert each partition's ``next_offset``, unless a higher offset is already stored."""
        offsets_df = positions.withColumns(
            {"sequence": F.col("next_offset"), "group_id": F.lit(self.group)}
        )
        store.upsert_offsets(transaction, offsets_df, self.layout)

    def _start(self, source: MessageSource, seed_df: DataFrame | None) -> DataFrame:
        if seed_df is not None and self.tables.version() == 0:
            # Validate before seeding, so a failed run can be retried at the same location with corrected entries.
            positions = self._checked(seed_df)
            store.seed(self.tables, seed_df)
            return positions
        # An out-of-order source may still deliver messages below the stored offsets. Read it from the seed
        # offsets and rely on receipts to deduplicate messages that were already consumed.
        return (
            self.positions()
            if source.in_order
            else self._checked(self.tables.read(store.SEED_TABLE))
        )

    def _checked(self, entries_df: DataFrame) -> DataFrame:
        # Non-offset nodes are normal in the hierarchical store. In the key-value store, unknown keys mean corruption.
        return load_positions(
            entries_df,
            self.layout,
            self.group,
            self.topics,
            strict=self.layout == KEY_LAYOUT,
        )

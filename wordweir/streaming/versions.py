"""Durable word counters that can be read as of an earlier time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.clock import batch_start
from wordweir.operators.counts import count_words
from wordweir.operators.keyed import reduce_by_key, make_reducer
from wordweir.sinks.tables import Snapshot, Table, Transaction
from wordweir.streaming.job import MicroBatch, MessageJob

VERSIONS_TABLE = Table(
    "counter_versions",
    "batch_id BIGINT, word STRING, cnt BIGINT",
    merge=make_reducer(["batch_id", "word"], cnt=F.sum),
)


class VersionedCounters(MessageJob):
    """Commits each batch's increments as a version. Totals as of a timestamp are the sum of all earlier versions."""

    def apply(self, micro_batch: MicroBatch, transaction: Transaction) -> None:
        transaction.append(
            VERSIONS_TABLE, count_words(micro_batch.messages, "batch_id")
        )

    def as_of(self, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the word totals for messages that arrived before each timestamp."""
        snapshot = self.tables.snapshot()
        boundaries = F.lit(self._borders(snapshot, timestamps)).cast("array<long>")
        versions = snapshot.read(VERSIONS_TABLE).withColumn(
            "border", F.explode(boundaries)
        )
        totals = reduce_by_key(
            versions.filter(F.col("batch_id") < F.col("border")),
            ["border", "word"],
            cnt=F.sum,
        )
        return totals.select(
            batch_start("border", self.interval).alias("as_of"), "word", "cnt"
        )

    def compact(self, retained_timestamps: Sequence[datetime]) -> None:
        """Merge the versions leading up to each retained timestamp into a single version.

        After compaction, the counters can be read as of the retained timestamps or any time after the latest one.
        """
        transaction = self.begin()
        boundaries = self._borders(transaction, retained_timestamps)
        compacted_batch_id = F.coalesce(
            *(
                F.when(F.col("batch_id") < boundary, boundary - 1)
                for boundary in boundaries
            ),
            "batch_id",
        )
        transaction.replace(
            VERSIONS_TABLE,
            VERSIONS_TABLE.merge(
                transaction.read(VERSIONS_TABLE).withColumn(
                    "batch_id", compacted_batch_id
                )
            ),
        )
        transaction.notes["retained"] = boundaries
        transaction.notes["folded_until"] = max(
            [*boundaries, transaction.notes.get("folded_until", boundaries[0])]
        )
        transaction.commit()

    def _borders(self, snapshot: Snapshot, timestamps: Sequence[datetime]) -> list[int]:
        """Return the IDs of batches starting at ``timestamps``. Raise ValueError if exact totals are unavailable."""
        if not timestamps:
            raise ValueError("name at least one time")
        boundaries = set()
        for timestamp in timestamps:
            boundary, remainder = divmod(timestamp.timestamp(), self.interval)
            if remainder:
                raise ValueError(
                    f"{timestamp} lies inside a version of {self.interval} seconds"
                )
            if (
                boundary < snapshot.notes.get("folded_until", boundary)
                and boundary not in snapshot.notes["retained"]
            ):
                raise ValueError(
                    f"{timestamp} was not retained when the counters were compacted"
                )
            boundaries.add(int(boundary))
        return sorted(boundaries)

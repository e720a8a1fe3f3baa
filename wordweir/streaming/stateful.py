"""Jobs backed by Spark's state store, so that each trigger accesses only the keys it updates.

Each job runs as two chained streaming queries. The ingestion query deduplicates each trigger's messages and
pre-aggregates them by key; the stateful query merges those aggregates into state. State therefore has one
entry per key rather than per message, and a hot key contributes just one row per batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordweir.errors import IncompatibleLocationError
from wordweir.operators.keyed import make_upsert_merge
from wordweir.session import default_settings, enough_partitions
from wordweir.sinks.tables import Table, TableSet, Transaction
from wordweir.streaming.job import with_trigger
from wordweir.streaming.outputs import FanOut, Output

# State can grow as large as the vocabulary, so keep it on disk in RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Checkpoint only the keys each trigger changed, and take snapshots in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Polling interval of the stateful query. With the ingestion interval, it would always just miss new aggregates.
HANDOVER_SECONDS = 2
# One task holds all keys that a trigger updates in a state store, so a large backlog needs more state partitions.
ROWS_PER_STORE = 4_000_000


class StatefulJob(ABC):
    """Base class that stores state and progress under ``checkpoint`` and the latest row per key under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        output: str,
        contributions: Output,
        keys: Sequence[str],
        result_schema: str,
        interval: int,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._feed = replace(contributions.table, shared=True)
        self.intake = FanOut(
            spark,
            f"{checkpoint}/intake",
            [replace(contributions, table=self._feed)],
            interval,
        )
        self.tables = TableSet(spark, output)
        self._state_checkpoint = f"{checkpoint}/state"
        self._table = Table(
            "current", f"{result_schema}, version BIGINT", merge=make_upsert_merge(keys)
        )

    @abstractmethod
    def track(self, contributions: DataFrame) -> DataFrame:
        """Apply the stateful transformation, emitting one row for each key updated in a trigger."""

    def run(
        self, stream_df: DataFrame, *, live: bool = False, reader: str = "main"
    ) -> None:
        """Run until stopped if ``live``; otherwise process the available data. Restarts resume from saved state."""
        if owner := self.tables.snapshot().notes.get("job"):
            raise IncompatibleLocationError(
                f"{self.tables.location} belongs to {owner}"
            )
        queries = []
        try:
            if live:
                queries.append(self.intake.start(stream_df, live=True, reader=reader))
            else:
                self.intake.run(stream_df, reader=reader)
            queries.append(self._start_tracking(live))
            # Stop the job as soon as either query terminates or fails.
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()

    def result(self) -> DataFrame:
        """Return the latest row for every key, including keys not updated by recent triggers."""
        return self.tables.read(self._table).drop("version")

    def publish(self, updates: DataFrame, transaction: Transaction) -> None:
        """Write and commit the rows that ``track`` emitted in one trigger."""
        transaction.append(
            self._table, updates.withColumn("version", F.lit(transaction.version))
        )
        transaction.commit()

    def _start_tracking(self, live: bool) -> StreamingQuery:
        staging_dir = self.intake.tables.shared_folder(self._feed.name)
        self.intake.tables.files.make_folder(staging_dir)
        contributions = self.spark.readStream.schema(self._feed.schema).parquet(
            staging_dir
        )
        writer = (
            self.track(contributions)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish_once)
        )
        writer = with_trigger(
            writer.option("checkpointLocation", self._state_checkpoint),
            HANDOVER_SECONDS,
            live,
        )
        # The first trigger fixes the number of state partitions for the lifetime of the checkpoint.
        has_state_stores = self.intake.tables.files.exists(
            f"{self._state_checkpoint}/state"
        )
        backlog_count = (
            0
            if has_state_stores
            else self.spark.read.schema(self._feed.schema).parquet(staging_dir).count()
        )
        with default_settings(self.spark, STATE_SETTINGS), enough_partitions(
            self.spark, backlog_count, ROWS_PER_STORE
        ):
            return writer.start()

    def _publish_once(self, updates: DataFrame, trigger_id: int) -> None:
        transaction = self.tables.begin()
        if trigger_id == 0:
            # A new checkpoint starts with empty state, so discard any output published from an earlier checkpoint.
            transaction.start_over()
        if transaction.notes.get("trigger") == trigger_id:
            # Already published before a crash, but all rows must still be consumed for the state store to commit.
            updates.write.format("noop").mode("append").save()
        else:
            transaction.notes["trigger"] = trigger_id
            self.publish(updates, transaction)

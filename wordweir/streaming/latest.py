"""Maintain a table of the latest value per key from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.operators.keyed import latest_by_key
from wordweir.schemas import MESSAGE_ID_COLUMNS
from wordweir.sinks.tables import Table
from wordweir.streaming.job import StreamJob

LATEST_VALUES_TABLE = Table(
    "latest_values",
    "topic STRING, msg_key STRING, msg_value STRING, partition_id INT, msg_offset BIGINT, arrived_at TIMESTAMP",
    merge=latest_by_key,
)


class LatestValues(StreamJob):
    """Upsert the latest message for each topic and key; a null value deletes the key.

    Deletes are retained as tombstones, so an older message delivered out of order cannot restore the key.
    Duplicates do not change which message is the latest, so this job needs no receipts.
    """

    fixed_settings = ()

    def result(self) -> DataFrame:
        """Return the latest record for each topic and key, excluding tombstones."""
        return self.tables.read(LATEST_VALUES_TABLE).filter(
            F.col("msg_value").isNotNull()
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("msg_key").isNotNull()).select(
            *MESSAGE_ID_COLUMNS, "msg_key", "msg_value", "arrived_at"
        )

    def process(self, trigger_df: DataFrame) -> None:
        if trigger_df.isEmpty():
            return
        transaction = self.begin()
        transaction.append(LATEST_VALUES_TABLE, latest_by_key(trigger_df))
        transaction.commit()

"""Kafka message source. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.errors import WordweirError
from wordweir.functions.text import decode_utf8
from wordweir.operators.positions import resume_from

# The connector's sentinels for the latest and earliest offsets, and its code for LogAppendTime timestamps.
_LATEST_OFFSET = -1
_EARLIEST_OFFSET = -2
_APPEND_TIME = 1
_DEFAULT_SETTINGS = {"maxOffsetsPerTrigger": "10000000"}


@dataclass(frozen=True)
class BrokerSource:
    """Reads from Kafka, starting at stored offsets, a timestamp or the earliest offsets.

    The connector requires explicit starting offsets to cover every partition, so a consumer group needs
    ``partition_counts`` (topic to number of partitions). ``settings`` are passed through to the connector, for
    example ``minPartitions`` or ``maxOffsetsPerTrigger`` (default: ten million).
    """

    servers: str
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)
    in_order: bool = True

    def open(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        positions: DataFrame | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Subscribe to ``topics`` (all topics by default) and stream their decoded messages.

        The starting position is resolved to offsets. Messages are never filtered by timestamp, since it may
        have been set by the producer.
        """
        records_df = (
            spark.readStream.format("kafka")
            .options(**self.options(topics, positions, since))
            .load()
        )
        messages_df = records_to_messages(records_df)
        return messages_df if positions is None else resume_from(messages_df, positions)

    def options(
        self,
        topics: Sequence[str] | None,
        positions: DataFrame | None,
        since: datetime | None,
    ) -> dict[str, str]:
        """Build the connector options for the given subscription and starting position."""
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        if positions is not None and (
            topics is None or not set(topics) <= set(self.partition_counts)
        ):
            raise WordweirError(
                "to resume from offsets, a broker needs each topic's name and number of partitions"
            )
        if positions is not None and not positions.isEmpty():
            default_offset = _EARLIEST_OFFSET if since is None else _LATEST_OFFSET
            start_options = {
                "startingOffsets": self._offsets_json(topics, positions, default_offset)
            }
        elif since is not None:
            start_options = {
                "startingTimestamp": str(int(since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **start_options,
            **_DEFAULT_SETTINGS,
            **self.settings,
        }

    def _offsets_json(
        self, topics: Sequence[str], positions: DataFrame, default_offset: int
    ) -> str:
        offsets = {
            topic: dict.fromkeys(range(self.partition_counts[topic]), default_offset)
            for topic in topics
        }
        for position in positions.toLocalIterator():
            if position.partition_id in offsets.get(position.topic, ()):
                offsets[position.topic][position.partition_id] = position.next_offset
        return json.dumps(offsets, separators=(",", ":"))


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message log schema.

    ``arrived_at`` is the broker's log append time if available, otherwise the trigger's start time, since producer
    timestamps do not reflect arrival. ``stamped_at`` is the record timestamp, which is stable across replays.
    """
    is_log_append_time = F.col("timestampType") == _APPEND_TIME
    return records_df.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        decode_utf8("key").alias("msg_key"),
        decode_utf8("value").alias("msg_value"),
        F.when(is_log_append_time, F.col("timestamp"))
        .otherwise(F.current_timestamp())
        .alias("arrived_at"),
        F.when(~is_log_append_time, F.col("timestamp")).alias("sent_at"),
        F.col("timestamp").alias("stamped_at"),
    )

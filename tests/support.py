"""Test data builders and pure-Python reference implementations for checking results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.sources.messages import LogSource

START_TIME = datetime.fromisoformat("2025-03-14 23:55:00+00:00")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


class Message(NamedTuple):
    topic: str
    partition_id: int
    msg_offset: int
    msg_key: str | None
    msg_value: str | None
    arrived_at: datetime
    sent_at: datetime | None


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def batch_id_at(seconds: float, interval: int) -> int:
    return int(at(seconds).timestamp() // interval)


def message(
    offset: int,
    value: str | None,
    arrival_seconds: float = 0,
    *,
    topic: str = "t",
    partition: int = 0,
    key: str | None = None,
    sent: float | None = None,
) -> Message:
    return Message(
        topic,
        partition,
        offset,
        key,
        value,
        at(arrival_seconds),
        None if sent is None else at(sent),
    )


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first, with timezone-aware timestamps."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_stored_messages(data_dir: str) -> set[Message]:
    return {
        Message(**row)
        for row in pq.read_table(f"{data_dir}/message_log.parquet").to_pylist()
    }


def split_into_words(value: str | None) -> list[str]:
    if not value:
        return [] if value is None else [""]
    words = value.split(" ")
    while words and not words[-1]:
        words.pop()
    return words


def word_counts(messages: Iterable[Message]) -> Counter[str]:
    return Counter(word for msg in messages for word in split_into_words(msg.msg_value))


class MessageLogWriter:
    """Writes test messages to a log directory, one Parquet file at a time."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        log_dir.mkdir()
        self.source = LogSource(str(log_dir))
        self._spark = spark
        self._folder = log_dir
        self._files = 0

    def deliver(self, *messages: Message) -> Path:
        self._files += 1
        staging_path = self._folder / f"_{self._files}"
        pq.write_table(create_arrow_table(messages, MESSAGE_SCHEMA), staging_path)
        return staging_path.rename(self._folder / f"{self._files:04d}.parquet")

    def stream(self) -> DataFrame:
        return self.source.open(self._spark)

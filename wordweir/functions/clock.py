"""Expressions for bucketing timestamps into batches. Batches are epoch-aligned, so time zones have no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName, column

SECONDS_PER_MINUTE = 60
MICROS_PER_SECOND = 1_000_000


def to_batch_id(time: ColumnOrName, interval_seconds: int) -> Column:
    """Return the ID of the batch that contains ``time``, for the given batch interval."""
    if interval_seconds < 1:
        raise ValueError(f"a batch lasts at least one second, not {interval_seconds}")
    return F.floor(F.unix_seconds(column(time)) / interval_seconds)


def batch_start(batch_id: ColumnOrName, interval_seconds: int) -> Column:
    """Return the start timestamp of a batch."""
    return F.timestamp_seconds(column(batch_id) * interval_seconds)


def minute_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of its minute."""
    return batch_start(to_batch_id(time, SECONDS_PER_MINUTE), SECONDS_PER_MINUTE)

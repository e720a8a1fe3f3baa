"""Track ingested messages with receipts: offset bitmaps that use one bit per message.

Spark's built-in streaming deduplication either keeps a state entry for every message or drops data that arrives
behind the watermark. Receipts deduplicate exactly for any delay, using a fraction of the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.operators.bitmaps import (
    CHUNK_KEYS,
    offset_to_chunk,
    contains_offset,
    build_offset_bitmaps,
)
from wordweir.operators.keyed import make_reducer
from wordweir.schemas import PARTITION_COLUMNS
from wordweir.session import BROADCAST_ROWS
from wordweir.sinks.tables import Snapshot, Table, Transaction

# Stable timestamp column, added by sources whose arrival times change on replay.
TIMESTAMP_COLUMN = "stamped_at"

RECEIPTS_TABLE = Table(
    "receipts",
    "topic STRING, partition_id INT, chunk BIGINT, mask BIGINT, first_stamp BIGINT, last_stamp BIGINT",
    merge=make_reducer(CHUNK_KEYS, mask=F.bit_or, first_stamp=F.min, last_stamp=F.max),
    sort_by=("last_stamp",),
)


def filter_unacknowledged(trigger_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the deduplicated messages that have no receipt yet. ``trigger_df`` should be cached.

    The messages are shuffled only if they contain duplicates or there are too many receipts to broadcast.
    """
    trigger_receipts = _build_receipts(trigger_df)
    agg_exprs = (
        F.count("*"),
        F.sum(F.col("rows") - F.bit_count("mask")),
        F.min("first_stamp"),
        F.max("last_stamp"),
    )
    chunk_count, duplicate_count, min_timestamp, max_timestamp = trigger_receipts.agg(
        *agg_exprs
    ).first()
    messages = trigger_df.distinct() if duplicate_count else trigger_df

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if chunk_count <= BROADCAST_ROWS else df

    # A duplicate has the same timestamp as its original, so only receipts in the trigger's time range can match.
    # The predicate is pushed down to the scan, which skips files outside that range.
    in_time_range = (F.col("last_stamp") >= F.lit(min_timestamp)) & (
        F.col("first_stamp") <= F.lit(max_timestamp)
    )
    lookup_keys = broadcast_if_small(trigger_receipts.select(*CHUNK_KEYS))
    existing_receipts = snapshot.read(
        RECEIPTS_TABLE,
        lambda df: df.filter(in_time_range).join(lookup_keys, CHUNK_KEYS, "left_semi"),
    )
    return (
        messages.withColumn("chunk", offset_to_chunk("msg_offset"))
        .join(
            broadcast_if_small(existing_receipts.select(*CHUNK_KEYS, "mask")),
            CHUNK_KEYS,
            "left",
        )
        .filter(F.col("mask").isNull() | ~contains_offset("msg_offset"))
        .select(*trigger_df.columns)
    )


def acknowledge(df: DataFrame, transaction: Transaction) -> DataFrame:
    """Write and return receipts for the messages, to be committed atomically with their results."""
    return transaction.append(RECEIPTS_TABLE, _build_receipts(df))


def count_ingested_messages(snapshot: Snapshot) -> DataFrame:
    """Return the number of ingested ``messages`` per partition."""
    return (
        snapshot.read(RECEIPTS_TABLE)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum(F.bit_count("mask")).alias("messages"))
    )


def _build_receipts(df: DataFrame) -> DataFrame:
    timestamp_micros = F.unix_micros(
        TIMESTAMP_COLUMN if TIMESTAMP_COLUMN in df.columns else "arrived_at"
    )
    time_bounds = F.min(timestamp_micros).alias("first_stamp"), F.max(
        timestamp_micros
    ).alias("last_stamp")
    return build_offset_bitmaps(df, *time_bounds, F.count("*").alias("rows"))

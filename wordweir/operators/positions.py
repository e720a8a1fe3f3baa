"""Consumer positions in the log: resume offsets, consumer lag and offset resets.

``positions`` is a table of ``topic``, ``partition_id`` and ``next_offset``. The first three filters support
both streaming and batch DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.keys import as_number, is_counter_key, offset_key_for_row_layout
from wordweir.operators import bitmaps
from wordweir.operators.keyed import deduplicate_messages, join_skewed
from wordweir.operators.ordered import TIME_BLOCK_BITS, running, aggregate_as_of
from wordweir.operators.ranges import get_consumed_ranges
from wordweir.schemas import (
    GROUP_PARTITION_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
)
from wordweir.session import broadcast_if_small, materialize


def resume_from(
    messages: DataFrame, positions: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Read partitions in ``positions`` from ``next_offset``, and all others from ``since`` (in full if None)."""
    fallback_filter = (
        F.lit(True) if since is None else F.col("arrived_at") >= F.lit(since)
    )
    should_read = F.coalesce(
        F.col("msg_offset") >= F.col("next_offset"), fallback_filter
    )
    return (
        join_skewed(messages, positions, PARTITION_COLUMNS, "left")
        .filter(should_read)
        .select(*messages.columns)
    )


def only_listed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Read only the partitions in ``positions``, from ``next_offset``. A null offset raises when evaluated."""
    error_message = F.format_string(
        "malformed start position for %s partition %d, needed at offset %d",
        *MESSAGE_ID_COLUMNS,
    )
    start = F.coalesce("next_offset", F.raise_error(error_message))
    return (
        join_skewed(messages, positions, PARTITION_COLUMNS)
        .filter(F.col("msg_offset") >= start)
        .select(*messages.columns)
    )


def filter_before_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Read only the partitions in ``positions``, up to but excluding ``next_offset``."""
    is_before = F.col("msg_offset") < F.col("next_offset")
    return (
        join_skewed(messages, positions, PARTITION_COLUMNS)
        .filter(is_before)
        .select(*messages.columns)
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (highest offset plus one) as ``next_offset``."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_offsets_for_time(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's lowest offset that arrived at or after ``timestamp``, or its end offset if none did."""
    first_match = F.min(
        F.when(F.col("arrived_at") >= F.lit(timestamp), F.col("msg_offset"))
    )
    return log.groupBy(*PARTITION_COLUMNS).agg(
        F.coalesce(first_match, F.max("msg_offset") + 1).alias("next_offset")
    )


def with_end_offset_as_of(
    probes: DataFrame,
    log: DataFrame,
    time_col: str,
    output_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """Add ``output_col``, the partition's end offset (highest offset plus one) as of each probe's ``time_col``."""
    arrivals = log.groupBy(
        *PARTITION_COLUMNS, F.unix_micros("arrived_at").alias("instant")
    ).agg((F.max("msg_offset") + 1).alias(output_col))
    timed_probes = probes.withColumn("instant", F.unix_micros(time_col))
    end_offsets = aggregate_as_of(
        timed_probes,
        arrivals,
        PARTITION_COLUMNS,
        "instant",
        {output_col: F.max},
        inclusive=inclusive,
        blocks=TIME_BLOCK_BITS,
    )
    return timed_probes.join(end_offsets, [*PARTITION_COLUMNS, "instant"], "left").drop(
        "instant"
    )


def with_stored_value(
    subscriptions: DataFrame, partitions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per subscription and topic partition, with its ``store_key`` and raw ``store_value``."""
    keyed = (
        subscriptions.distinct()
        .join(partitions, "topic")
        .withColumn("store_key", offset_key_for_row_layout())
    )
    # Most entries are counters, which can only match the join key if their word ends like a partition ID.
    candidates = stores.filter(
        ~is_counter_key("store_key") | F.col("store_key").rlike(r":-?[0-9]+\z")
    )
    return keyed.join(candidates, ["layout", "store_key"], "left")


def plan_consumer_resume(
    subscriptions: DataFrame, log: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute the start offset, its source (``origin``) and the backlog for each group and partition."""
    offset_bitmaps = bitmaps.build_offset_bitmaps(log)
    origin = (
        F.when(as_number("store_value").isNotNull(), "stored")
        .when(F.col("store_value").isNotNull(), "invalid")
        .when(F.col("reset_policy") == "smallest", "earliest")
        .otherwise("latest")
    )
    stored = with_stored_value(
        subscriptions, bitmaps.get_partition_offset_ranges(offset_bitmaps), stores
    )
    start_offsets = _with_start_offset(
        materialize(stored.withColumn("origin", origin), "origins"), log
    )
    start_offsets = start_offsets.select(
        *GROUP_PARTITION_COLUMNS, "origin", "start_offset", "end_offset", "total"
    )
    with_counts = bitmaps.with_messages_below(
        materialize(start_offsets, "starts"), offset_bitmaps, "start_offset"
    )
    has_start_offset = F.col("start_offset").isNotNull()
    return with_counts.select(
        *GROUP_PARTITION_COLUMNS,
        "origin",
        "start_offset",
        F.when(has_start_offset, F.col("total") - F.col("below"))
        .otherwise(0)
        .alias("messages"),
        F.when(has_start_offset, F.greatest("start_offset", "end_offset")).alias(
            "next_offset"
        ),
    )


def _with_start_offset(origins: DataFrame, log: DataFrame) -> DataFrame:
    is_latest = F.col("origin") == "latest"
    # Only messages that predate the last "latest" subscription matter, usually a small fraction of the log.
    cutoffs = (
        origins.filter(is_latest)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.max("subscribed_at").alias("last_joined"))
    )
    is_before_cutoff = F.col("arrived_at") < F.col("last_joined")
    pruned_log = join_skewed(
        log, broadcast_if_small(cutoffs), PARTITION_COLUMNS
    ).filter(is_before_cutoff)
    start = (
        F.when(is_latest, F.coalesce("end_then", "first_offset"))
        .when(F.col("origin") == "earliest", F.col("first_offset"))
        .otherwise(as_number("store_value"))
    )
    return with_end_offset_as_of(
        origins, pruned_log, "subscribed_at", "end_then", inclusive=False
    ).withColumn("start_offset", start)


def plan_offset_reset(
    subscriptions: DataFrame, log: DataFrame, stores: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the old and new stored value of every subscribed offset for a reset of all groups to ``timestamp``."""
    stored = with_stored_value(
        subscriptions, get_offsets_for_time(log, timestamp), stores
    )
    return stored.filter(F.col("store_key").isNotNull()).select(
        "layout",
        *GROUP_PARTITION_COLUMNS,
        "store_key",
        F.col("store_value").alias("old_value"),
        F.col("next_offset").cast("string").alias("store_value"),
    )


def get_truncation_offsets(
    subscriptions: DataFrame, log: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the slowest group's offset per subscribed partition, with removable and retained message counts."""
    offset_bitmaps = bitmaps.build_offset_bitmaps(log)
    stored = with_stored_value(
        subscriptions, bitmaps.get_partition_offset_ranges(offset_bitmaps), stores
    )
    group_position = F.struct(
        F.coalesce(as_number("store_value"), "first_offset").alias("safe_offset"),
        F.col("group_id").alias("slowest_group"),
    )
    slowest = stored.groupBy(*PARTITION_COLUMNS, "total").agg(
        F.min(group_position).alias("slowest")
    )
    safe_offsets = materialize(
        slowest.select(*PARTITION_COLUMNS, "total", "slowest.*"), "slowest"
    )
    return bitmaps.with_messages_below(
        safe_offsets, offset_bitmaps, "safe_offset"
    ).select(
        *PARTITION_COLUMNS,
        "safe_offset",
        "slowest_group",
        F.col("below").alias("removable"),
        (F.col("total") - F.col("below")).alias("retained"),
    )


def compute_consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the ``pending`` message count, oldest pending arrival time and ``status`` for each stored offset."""
    # Negating offsets reverses the order, which turns counting messages at or after an offset into a running total.
    messages = deduplicate_messages(log, "arrived_at").select(
        *PARTITION_COLUMNS,
        (-F.col("msg_offset")).alias("countdown"),
        F.lit(1).cast("long").alias("pending"),
        F.col("arrived_at").alias("oldest_pending"),
    )
    probes = offsets.withColumn("countdown", -F.col("next_offset"))
    backlog = aggregate_as_of(
        probes,
        messages,
        PARTITION_COLUMNS,
        "countdown",
        {"pending": F.sum, "oldest_pending": F.min},
    )
    offset_ranges = log.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    status = (
        F.when(F.col("end_offset").isNull(), "no_messages")
        .when(F.col("next_offset") < F.col("first_offset"), "expired")
        .when(F.col("next_offset") > F.col("end_offset"), "ahead")
        .otherwise("ok")
    )
    return (
        join_skewed(probes, offset_ranges, PARTITION_COLUMNS, "left")
        .join(backlog, [*PARTITION_COLUMNS, "countdown"], "left")
        .fillna({"pending": 0})
        .select(
            *offsets.columns,
            "end_offset",
            "pending",
            "oldest_pending",
            status.alias("status"),
        )
    )


def renumber_offsets(log: DataFrame) -> DataFrame:
    """Deduplicate and renumber each partition contiguously from 0, keeping the old offset in ``original_offset``."""
    messages = log.distinct().withColumn("place", F.lit(1).cast("long"))
    offset_cols = {
        "original_offset": F.col("msg_offset"),
        "msg_offset": F.col("place") - 1,
    }
    return (
        running(messages, PARTITION_COLUMNS, "msg_offset", {"place": F.sum})
        .withColumns(offset_cols)
        .drop("place")
    )


def translate_offsets(offsets: DataFrame, renumbered: DataFrame) -> DataFrame:
    """Map each stored offset to the equivalent ``new_offset`` in the renumbered log.

    ``resumes_at`` is the original offset of the next message to read, or null if there is none.
    """
    original_offsets = renumbered.select(
        *PARTITION_COLUMNS, F.col("original_offset").alias("msg_offset")
    )
    translated = bitmaps.with_messages_below(
        offsets, bitmaps.build_offset_bitmaps(original_offsets), "next_offset"
    )
    offset_lookup = renumbered.selectExpr(
        *PARTITION_COLUMNS, "msg_offset AS below", "original_offset AS resumes_at"
    )
    return join_skewed(
        translated, offset_lookup, [*PARTITION_COLUMNS, "below"], "left"
    ).selectExpr(
        "layout",
        *GROUP_PARTITION_COLUMNS,
        "next_offset AS old_offset",
        "below AS new_offset",
        "resumes_at",
    )


def split_offset_ranges(unread: DataFrame, limit: int) -> DataFrame:
    """Split each partition's unread messages into ranges of up to ``limit`` messages, indexed by ``round_no``."""
    if limit < 1:
        raise ValueError(f"the limit must be at least one message, not {limit}")
    chunks = bitmaps.build_offset_bitmaps(unread).withColumn(
        "earlier", F.bit_count("mask").cast("long")
    )
    chunks = running(
        chunks, PARTITION_COLUMNS, "chunk", {"earlier": F.sum}, inclusive=False
    )
    offsets = chunks.withColumn(
        "msg_offset",
        F.explode(
            F.sequence(bitmaps.chunk_start_offset(), bitmaps.chunk_end_offset() - 1)
        ),
    )
    rank = F.zeroifnull("earlier") + bitmaps.count_below("msg_offset")
    messages = offsets.filter(bitmaps.contains_offset("msg_offset"))
    return get_consumed_ranges(
        messages.withColumn("round_no", F.call_function("div", rank, F.lit(limit))),
        "round_no",
    )

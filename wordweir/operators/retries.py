"""Distinguish producer retries from original messages.

Messages with the same topic, key, value and ``sent_at`` belong to one send. A message is a retry if the previous
one in its send arrived at most ``gap`` seconds earlier. Arrivals are bucketed into slots of ``gap`` seconds. Within
a slot, every message after the first is a retry, so only the count and the first and last arrival are needed.
This reduces even a continuously retried send to one row per slot before any sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions.clock import MICROS_PER_SECOND, to_batch_id
from wordweir.operators.counts import explode_words
from wordweir.operators.keyed import reduce_by_key

# Key each send by its timestamp and a 128-bit content digest so that retry detection does not shuffle message text.
SEND_KEY_COLUMNS = ["sent_at", "digest_high", "digest_low"]


def send_slots(messages: DataFrame, gap: int) -> DataFrame:
    """Return the message count, first and last arrival, and one ``example`` message per send and time slot."""
    arrival = F.unix_micros("arrived_at")
    example = F.struct(
        F.min_by("partition_id", "msg_offset").alias("partition_id"),
        F.min("msg_offset").alias("msg_offset"),
    ).alias("example")
    return (
        _with_send_digest(messages)
        .groupBy(*SEND_KEY_COLUMNS, to_batch_id("arrived_at", gap).alias("slot"))
        .agg(
            F.count("*").alias("messages"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
            example,
        )
        .drop("slot")
    )


def compute_retry_increments(
    new_slots: DataFrame, existing_slots: DataFrame, gap: int
) -> DataFrame:
    """Return the ``retries`` that ``new_slots`` add to ``existing_slots`` per send, omitting unchanged sends.

    The increment can exceed the number of new messages, because a late arrival may reclassify an original as a retry.
    """
    preceding_window = (
        Window.partitionBy(*SEND_KEY_COLUMNS)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def flag_originals(is_included: Column) -> Column:
        is_within_gap = (
            F.col("first")
            - F.max(F.when(is_included, F.col("last"))).over(preceding_window)
            <= gap * MICROS_PER_SECOND
        )
        return (is_included & ~F.coalesce(is_within_gap, F.lit(False))).cast("long")

    is_new = F.col("is_new")
    increment = (
        F.when(is_new, F.col("messages")).otherwise(0)
        - flag_originals(F.lit(True))
        + flag_originals(~is_new)
    )
    all_slots = new_slots.withColumn("is_new", F.lit(True)).unionByName(
        existing_slots.withColumn("is_new", F.lit(False))
    )
    send_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_example = F.first(F.when(is_new, F.col("example")), ignorenulls=True).over(
        send_window
    )
    changed = all_slots.withColumns(
        {"retries": increment, "example": new_example}
    ).filter(F.col("retries") != 0)
    return reduce_by_key(changed, [*SEND_KEY_COLUMNS, "example"], retries=F.sum).select(
        *SEND_KEY_COLUMNS, "example.*", "retries"
    )


def count_without_retries(messages: DataFrame, retries: DataFrame) -> DataFrame:
    """Return the ``cnt`` and ``retry_cnt`` deltas per topic and word, given ``compute_retry_increments`` output."""
    # Read each send's words from one representative message, so this join has no hot key.
    retried_messages = _with_send_digest(messages).join(
        retries, [*SEND_KEY_COLUMNS, "partition_id", "msg_offset"]
    )
    adjustments = retried_messages.select(
        "topic", "msg_value", -F.col("retries"), "retries"
    )
    weighted = messages.select(
        "topic", "msg_value", F.lit(1).alias("cnt"), F.lit(0).alias("retry_cnt")
    ).union(adjustments)
    words = explode_words(weighted, "topic", "cnt", "retry_cnt")
    return reduce_by_key(words, ["topic", "word"], cnt=F.sum, retry_cnt=F.sum)


def _with_send_digest(messages: DataFrame) -> DataFrame:
    """Add the send digest columns and drop messages without ``sent_at``, which cannot be retries."""
    content = [
        "topic",
        F.col("msg_key").isNull(),
        "msg_key",
        F.col("msg_value").isNull(),
        "msg_value",
    ]
    digest = {
        "digest_high": F.xxhash64(*content),
        "digest_low": F.xxhash64(F.lit("low"), *reversed(content)),
    }
    return messages.filter(F.col("sent_at").isNotNull()).withColumns(digest)

"""Data quality checks for a message log: payload anomalies, duplicates, offset gaps and partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions.text import split_words
from wordweir.operators.bitmaps import (
    chunk_end_offset,
    chunk_start_offset,
    build_offset_bitmaps,
)
from wordweir.operators.keyed import deduplicate_messages
from wordweir.operators.ordered import running
from wordweir.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS


def audit_payloads(log: DataFrame) -> DataFrame:
    """Profile each topic for payloads that distort word counts: nulls, blanks, empty words and oversized content."""
    # Compute payload metrics before deduplicating to avoid shuffling the text.
    lengths = F.col("lengths")
    message_metrics = deduplicate_messages(
        log.select(
            *MESSAGE_ID_COLUMNS,
            F.transform(split_words("msg_value"), lambda word: F.length(word)).alias(
                "lengths"
            ),
        ),
        F.array_size(lengths).cast("long").alias("words"),
        (F.array_size(lengths) - F.array_size(F.array_remove(lengths, 0))).alias(
            "empty_words"
        ),
        F.array_max(lengths).cast("long").alias("longest_word"),
    )
    return message_metrics.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("words").isNull()).alias("null_values"),
        F.count_if(F.col("words") == 0).alias("blank_values"),
        F.zeroifnull(F.sum("words")).alias("words"),
        F.zeroifnull(F.sum("empty_words")).alias("empty_words"),
        F.zeroifnull(F.max("words")).alias("most_words"),
        F.zeroifnull(F.max("longest_word")).alias("longest_word"),
    )


def audit_offsets(log: DataFrame) -> DataFrame:
    """Report each partition's redelivered rows and the gaps between its first and last offsets."""
    chunks = build_offset_bitmaps(log, F.count("*").alias("rows")).withColumn(
        "previous_end", chunk_end_offset()
    )
    chunks = running(
        chunks, PARTITION_COLUMNS, "chunk", {"previous_end": F.max}, inclusive=False
    )
    intra_chunk_gaps = F.regexp_extract_all(F.bin("mask"), F.lit("0+(?=1)"), F.lit(0))
    gap_lengths = F.concat(
        F.transform(intra_chunk_gaps, lambda gap: F.length(gap).cast("long")),
        F.array_remove(
            F.array(F.zeroifnull(chunk_start_offset() - F.col("previous_end"))), 0
        ),
    )
    message_count = F.sum(F.bit_count("mask"))
    first_offset = F.min(chunk_start_offset())
    end_offset = F.max(chunk_end_offset())
    return (
        chunks.withColumn("hole_lengths", gap_lengths)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            message_count.alias("messages"),
            (F.sum("rows") - message_count).alias("redelivered"),
            first_offset.alias("first_offset"),
            end_offset.alias("end_offset"),
            F.sum(F.size("hole_lengths")).alias("holes"),
            (end_offset - first_offset - message_count).alias("missing"),
            F.zeroifnull(F.max(F.array_max("hole_lengths"))).alias("largest_hole"),
        )
    )


def compute_partition_skew(log: DataFrame) -> DataFrame:
    """Compute each partition's message count relative to the topic mean, and its most frequent key."""
    key_counts = (
        deduplicate_messages(log, "msg_key")
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(F.count("*").alias("messages"))
    )
    sort_key = F.when(
        F.col("msg_key").isNotNull(),
        F.struct((-F.col("messages")).alias("lack"), "msg_key"),
    )
    partitions = key_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"), F.min(sort_key).alias("top")
    )
    return partitions.select(
        *PARTITION_COLUMNS,
        "messages",
        (F.col("messages") / F.avg("messages").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        F.col("top.msg_key").alias("top_key"),
        F.zeroifnull(-F.col("top.lack")).alias("top_key_messages"),
    )

"""Reading, ranking, auditing and undoing the durable word counters of the flat store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.keys import (
    KEY_LAYOUT,
    as_number,
    extract_counter_word,
    is_counter_key,
)
from wordweir.operators.counts import count_words
from wordweir.operators.keyed import deduplicate_messages, join_skewed
from wordweir.operators.offsets import get_listed_positions
from wordweir.operators.ordered import SPARSE_BLOCK_BITS, running
from wordweir.operators.positions import filter_before_offsets
from wordweir.schemas import PARTITION_COLUMNS
from wordweir.session import broadcast_if_small


def split_counters(flat_store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counter entries into valid rows (``word``, ``cnt``) and malformed entries with non-numeric values."""
    counters = flat_store.filter(is_counter_key("store_key")).withColumn(
        "cnt", as_number("store_value")
    )
    valid = counters.filter(F.col("cnt").isNotNull()).select(
        extract_counter_word("store_key").alias("word"), "cnt"
    )
    malformed = counters.filter(F.col("cnt").isNull())
    return valid, malformed.select(
        "store_key", "store_value", F.lit("bad_counter").alias("reason")
    )


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add each word's rank as ``place``: one plus the number of words with a higher count.

    Only the distinct counts are sorted, and they are sorted per block to avoid a global sort.
    """
    histogram = counts.groupBy((-F.col("cnt")).alias("countdown")).agg(
        F.count("*").alias("higher")
    )
    ranks = running(
        histogram,
        [],
        "countdown",
        {"higher": F.sum},
        inclusive=False,
        blocks=SPARSE_BLOCK_BITS,
    ).select(
        (-F.col("countdown")).alias("cnt"), (F.zeroifnull("higher") + 1).alias("place")
    )
    return join_skewed(counts, broadcast_if_small(ranks), ["cnt"]).select(
        "word", "cnt", "place"
    )


def audit_counters(
    log: DataFrame, flat_store: DataFrame, group: str, topic: str
) -> DataFrame:
    """Recount the words in the retained messages a group has consumed, and flag missing or undercounted counters.

    Stored counters also include expired messages, so a value above the recount is valid.
    """
    positions = get_listed_positions(flat_store, KEY_LAYOUT, group, [topic])
    consumed = filter_before_offsets(
        deduplicate_messages(log.filter(F.col("topic") == topic), "msg_value"),
        positions,
    )
    recounts = count_words(consumed).withColumnRenamed("cnt", "recount")
    stored = split_counters(flat_store)[0].withColumnRenamed("cnt", "stored_cnt")
    status = (
        F.when(F.col("stored_cnt").isNull(), "missing")
        .when(F.col("stored_cnt") < F.col("recount"), "short")
        .otherwise("ok")
    )
    return recounts.join(stored, "word", "left").withColumn("status", status)


def find_rewind_ranges(
    log: DataFrame, flat_store: DataFrame, group: str, topic: str, time: datetime
) -> DataFrame:
    """Return a group's consumed offset range per partition, starting at the first message at or after ``time``."""
    recent_messages = log.filter(
        (F.col("topic") == topic) & (F.col("arrived_at") >= F.lit(time))
    )
    targets = recent_messages.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("from_offset")
    )
    positions = get_listed_positions(
        flat_store, KEY_LAYOUT, group, [topic]
    ).withColumnRenamed("next_offset", "until_offset")
    return targets.join(positions, PARTITION_COLUMNS).filter(
        F.col("from_offset") < F.col("until_offset")
    )


def rewind_counts(
    log: DataFrame, flat_store: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the counters before and after subtracting the word counts in ``ranges`` (one range per partition)."""
    in_range = (F.col("msg_offset") >= F.col("from_offset")) & (
        F.col("msg_offset") < F.col("until_offset")
    )
    rewound_messages = join_skewed(
        deduplicate_messages(log, "msg_value"), ranges, PARTITION_COLUMNS
    ).filter(in_range)
    decrements = count_words(rewound_messages).withColumnRenamed("cnt", "removed")
    old_count = F.zeroifnull("cnt")
    return decrements.join(split_counters(flat_store)[0], "word", "left").select(
        "word",
        old_count.alias("old_cnt"),
        "removed",
        F.greatest(old_count - F.col("removed"), F.lit(0)).alias("cnt"),
    )

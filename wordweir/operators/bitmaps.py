"""Bitmap encoding of log offsets: one row with a 64-bit ``mask`` per ``chunk`` of 64 offsets.

Setting a bit is idempotent, so no separate deduplication step is needed, and the log shrinks by up to
64x before the shuffle. Offset gaps are unset bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName, column
from wordweir.operators.keyed import join_skewed
from wordweir.operators.ordered import aggregate_as_of
from wordweir.schemas import PARTITION_COLUMNS

CHUNK_BITS = 6
CHUNK_SIZE = 1 << CHUNK_BITS
CHUNK_KEYS = [*PARTITION_COLUMNS, "chunk"]


def offset_to_chunk(offset: ColumnOrName) -> Column:
    """Return the index of the chunk containing ``offset``."""
    return F.shiftright(offset, CHUNK_BITS)


def offset_to_bitmask(offset: ColumnOrName) -> Column:
    """Return a mask with only the bit for ``offset`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(offset))


def contains_offset(offset: ColumnOrName) -> Column:
    """Check whether the bit for ``offset`` is set in the row's mask."""
    return F.col("mask").bitwiseAND(offset_to_bitmask(offset)) != 0


def count_below(offset: ColumnOrName) -> Column:
    """Count the offsets in the row's mask that are below ``offset``, which must be in the same chunk."""
    upper_bits = F.call_function(
        "shiftrightunsigned", F.col("mask"), _bit_position(offset)
    )
    return F.bit_count("mask") - F.bit_count(upper_bits)


def _bit_position(offset: ColumnOrName) -> Column:
    return column(offset).bitwiseAND(CHUNK_SIZE - 1).cast("int")


def chunk_start_offset() -> Column:
    """Return the lowest offset present in the row's chunk."""
    return F.col("chunk") * CHUNK_SIZE + F.length(
        F.substring_index(F.bin("mask"), "1", -1)
    )


def chunk_end_offset() -> Column:
    """Return the exclusive end offset of the row's chunk: the highest offset present plus one."""
    return F.col("chunk") * CHUNK_SIZE + F.length(F.bin("mask"))


def build_offset_bitmaps(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the log into one row per nonempty chunk, with its mask and any ``extra_aggs``."""
    # The keys are never null. Making that explicit stops joins from inferring null filters on only some branches
    # of the plan, which would prevent Spark from reusing one scan and shuffle across them.
    non_null = log.filter(
        F.col("topic").isNotNull() & F.col("partition_id").isNotNull()
    )
    return non_null.groupBy(
        *PARTITION_COLUMNS,
        F.coalesce(offset_to_chunk("msg_offset"), F.lit(0)).alias("chunk"),
    ).agg(F.bit_or(offset_to_bitmask("msg_offset")).alias("mask"), *extra_aggs)


def count_messages(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count distinct messages grouped by ``keys``, returning the count in ``output_col``."""
    chunks = df.groupBy(
        *dict.fromkeys([*keys, *PARTITION_COLUMNS]), offset_to_chunk("msg_offset")
    )
    masks = chunks.agg(F.bit_or(offset_to_bitmask("msg_offset")).alias("mask"))
    return masks.groupBy(*keys).agg(F.sum(F.bit_count("mask")).alias(output_col))


def get_partition_offset_ranges(bitmaps: DataFrame) -> DataFrame:
    """Return the ``first_offset``, ``end_offset`` and ``total`` message count of each partition."""
    return bitmaps.groupBy(*PARTITION_COLUMNS).agg(
        F.min(chunk_start_offset()).alias("first_offset"),
        F.max(chunk_end_offset()).alias("end_offset"),
        F.sum(F.bit_count("mask")).alias("total"),
    )


def with_messages_below(
    probes: DataFrame, bitmaps: DataFrame, offset_col: str
) -> DataFrame:
    """Add ``below``: the number of messages in the probe's partition with an offset less than ``offset_col``."""
    chunk_counts = bitmaps.select(
        *CHUNK_KEYS, F.bit_count("mask").cast("long").alias("below")
    )
    keyed_probes = probes.withColumn("chunk", offset_to_chunk(offset_col))
    prefix_sums = aggregate_as_of(
        keyed_probes,
        chunk_counts,
        PARTITION_COLUMNS,
        "chunk",
        {"below": F.sum},
        inclusive=False,
    )
    return (
        join_skewed(
            keyed_probes,
            prefix_sums.join(bitmaps, CHUNK_KEYS, "left"),
            CHUNK_KEYS,
            "left",
        )
        .withColumn(
            "below", F.zeroifnull("below") + F.zeroifnull(count_below(offset_col))
        )
        .drop("chunk", "mask")
    )

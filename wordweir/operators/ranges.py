"""Derive half-open offset ranges from messages, and range-join messages to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.schemas import PARTITION_COLUMNS

CELL_KEY_COLUMNS = [*PARTITION_COLUMNS, "cell_bits", "cell"]

# Cells are bins of 2**5, 2**15, ... offsets. A range uses the smallest size at which it spans at most MAX_CELLS.
MIN_CELL_BITS = 5
CELL_BITS = range(MIN_CELL_BITS, 64, 10)
MAX_CELLS = 1 << CELL_BITS.step


def get_consumed_ranges(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the offset range and message count, grouped by ``keys`` and partition."""
    return messages.groupBy(*keys, *PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("messages"),
    )


def split_ranges_into_cells(ranges: DataFrame) -> DataFrame:
    """Split ranges at cell boundaries into one row per subrange. Empty and inverted ranges are dropped.

    Cells turn a range join into an equi-join whose keys spread a hot partition across many tasks.
    Cell size scales with range length, so even a range over all offsets produces only a few rows.
    """
    first = F.col("from_offset")
    last = F.col("until_offset") - 1
    cell_bits = F.coalesce(
        *(
            F.when(
                F.shiftright(last, bits) - F.shiftright(first, bits) < MAX_CELLS, bits
            )
            for bits in CELL_BITS
        )
    )
    cell_size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell_bits"))
    cell_start = F.col("cell") * cell_size
    return (
        ranges.filter(F.col("from_offset") < F.col("until_offset"))
        .withColumn("cell_bits", cell_bits)
        .withColumn(
            "cell", F.explode(F.sequence(_get_cell_index(first), _get_cell_index(last)))
        )
        .withColumns(
            {
                "from_offset": F.greatest(first, cell_start),
                "until_offset": F.least(last, cell_start + (cell_size - 1)) + 1,
            }
        )
    )


def expand_to_finest_cells(subranges: DataFrame, log: DataFrame) -> DataFrame:
    """Expand each coarse subrange into one row per non-empty finest cell it overlaps, skipping offset gaps."""
    coarse = subranges.filter(F.col("cell_bits") > MIN_CELL_BITS)
    coarse_bits = [
        row.cell_bits
        for row in coarse.select("cell_bits").distinct().take(len(CELL_BITS))
    ]
    if not coarse_bits:
        return subranges
    non_empty_cells = (
        log.select(
            *PARTITION_COLUMNS,
            F.col("msg_offset").bitwiseAND(-1 << MIN_CELL_BITS).alias("start"),
        )
        .distinct()
        .withColumn("cell_bits", F.explode(F.lit(coarse_bits)))
        .withColumn("cell", _get_cell_index(F.col("start")))
    )
    overlaps = (F.col("start") < F.col("until_offset")) & (
        F.col("start") + (1 << MIN_CELL_BITS) > F.col("from_offset")
    )
    refined = (
        non_empty_cells.join(coarse, CELL_KEY_COLUMNS)
        .filter(overlaps)
        .withColumn("cell", F.shiftright("start", MIN_CELL_BITS))
    )
    return subranges.filter(F.col("cell_bits") == MIN_CELL_BITS).unionByName(
        refined.drop("start")
    )


def join_messages_to_cells(messages: DataFrame, subranges: DataFrame) -> DataFrame:
    """Join messages to their covering subranges from ``expand_to_finest_cells``. A cell has few distinct messages."""
    binned = messages.withColumn("cell", F.shiftright("msg_offset", MIN_CELL_BITS))
    in_range = (F.col("msg_offset") >= F.col("from_offset")) & (
        F.col("msg_offset") < F.col("until_offset")
    )
    joined = binned.join(subranges, [*PARTITION_COLUMNS, "cell"]).filter(in_range)
    return joined.drop("cell_bits", "cell", "from_offset", "until_offset")


def _get_cell_index(offset: Column) -> Column:
    return F.call_function("shiftright", offset, F.col("cell_bits"))

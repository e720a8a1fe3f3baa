"""Cumulative aggregates and as-of lookups over keys that may be heavily skewed.

A plain window would sort an entire hot partition in one task. Instead, the ordering column is bucketed into
blocks that are scanned in parallel. Only one summary row per block goes through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName
from wordweir.operators.keyed import Aggregator, reduce_by_key

# Block sizes as base-2 exponents. A second entry buckets the block summaries again.
OFFSET_BLOCKS = (16,)
# For microsecond timestamps: about 17 seconds per block.
TIME_BLOCK_BITS = (24,)
# For sparse values. No window partition exceeds 2**24 distinct values, regardless of their distribution.
SPARSE_BLOCK_BITS = (16, 24)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregators: Mapping[str, Aggregator],
    *,
    inclusive: bool = True,
    blocks: Sequence[int] = OFFSET_BLOCKS,
    ties: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Replace each column named in ``aggregators`` with its cumulative aggregate per key.

    ``order_col`` must be a non-null integer with few duplicates per key; ``ties`` lists the tiebreakers. Aggregators
    must be able to merge their own results, like sum, min and max. ``inclusive=False`` excludes the current row.
    """
    block_col = f"{order_col}_block"
    if blocks:
        df = df.withColumn(block_col, F.shiftright(order_col, blocks[0]))
        summaries = reduce_by_key(df, [*keys, block_col], **aggregators)
        preceding_totals = running(
            summaries, keys, block_col, aggregators, inclusive=False, blocks=blocks[1:]
        )
        # Seed each block with one row aggregating all preceding blocks. It sorts first because its order_col is null.
        df = df.unionByName(preceding_totals, allowMissingColumns=True)
        keys = [*keys, block_col]
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first(order_col), *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    totals = df.withColumns(
        {
            name: agg_fn(F.col(name)).over(cumulative_window)
            for name, agg_fn in aggregators.items()
        }
    )
    return totals.filter(F.col(order_col).isNotNull()).drop(block_col)


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregators: Mapping[str, Aggregator],
    *,
    inclusive: bool = True,
    blocks: Sequence[int] = OFFSET_BLOCKS,
) -> DataFrame:
    """Aggregate ``facts`` as of each distinct key and ``order_col`` value in ``probes``.

    ``facts`` must have one row per key and ``order_col`` value. Probes and facts are unioned and sorted rather
    than range-joined, so the cost scales with the sum of their sizes instead of the product.
    """
    probe_rows = (
        probes.select(*keys, order_col)
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    fact_rows = facts.select(
        *keys, order_col, *aggregators, F.lit(False).alias("_asked")
    )
    tiebreaker = F.asc("_asked") if inclusive else F.desc("_asked")
    combined = fact_rows.unionByName(probe_rows, allowMissingColumns=True)
    return (
        running(
            combined, keys, order_col, aggregators, blocks=blocks, ties=[tiebreaker]
        )
        .filter("_asked")
        .drop("_asked")
    )

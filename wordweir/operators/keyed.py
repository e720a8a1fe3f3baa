"""Aggregation and ranking by key. Rows are reduced before the shuffle to limit the cost of hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName
from wordweir.schemas import MESSAGE_ID_COLUMNS
from wordweir.session import broadcast_if_small

Aggregator = Callable[[Column], Column]

_MAX_PUSHDOWN_KEYS = 100


def deduplicate_messages(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per message, with the message ID columns and ``columns``.

    Duplicates of a message are identical, so ``distinct`` is sufficient. It uses a hash aggregate, whereas
    ``dropDuplicates`` by key would require a sort.
    """
    return log.select(*MESSAGE_ID_COLUMNS, *columns).distinct()


def reduce_by_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], **aggregators: Aggregator
) -> DataFrame:
    """Group by ``keys`` and apply an associative aggregate to each named column, e.g. ``cnt=F.sum, last=F.max``.

    Column names are preserved, so partial results from any split of the input can be reduced again.
    """
    return rows.groupBy(*keys).agg(
        *(agg_fn(F.col(name)).alias(name) for name, agg_fn in aggregators.items())
    )


def make_reducer(
    keys: Sequence[str], **aggregators: Aggregator
) -> Callable[[DataFrame], DataFrame]:
    """Return a table merge function that applies ``reduce_by_key`` with the given keys and aggregators."""
    return lambda rows: reduce_by_key(rows, keys, **aggregators)


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``rows``, letting adaptive query execution (AQE) split hot keys.

    Spark leaves a hot key in one task if the join shares its shuffle with an upstream or downstream aggregate.
    Adding a synthetic join key forces a dedicated shuffle. Broadcast joins are unaffected.
    """
    key_hash = F.hash(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, table))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins its input with ``keys``, whose columns must be strings or integers.

    Unmatched rows are not shuffled unless ``keys`` is too large to broadcast. Small key sets are also pushed
    down as a predicate, which lets the scan skip most of a file sorted by key.
    """
    distinct_keys = broadcast_if_small(keys.distinct())
    pushdown_keys = distinct_keys.take(_MAX_PUSHDOWN_KEYS + 1)

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        for name in keys.columns if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS else ():
            rows = rows.filter(
                F.col(name).isin({key[name] for key in pushdown_keys} - {None})
            )
        return rows.join(distinct_keys, keys.columns, "left_semi").select(*rows.columns)

    return filter_by_keys


def top_n_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, with their row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def make_upsert_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps the row with the highest ``version`` for each key."""
    return lambda rows: top_n_by_key(rows, keys, [F.desc("version")], 1, "_age").drop(
        "_age"
    )


def latest_by_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per topic and key by arrival time, breaking ties by partition, then offset."""
    newest_first = [
        F.desc(name) for name in ("arrived_at", "partition_id", "msg_offset")
    ]
    return top_n_by_key(messages, ["topic", "msg_key"], newest_first, 1).drop("place")

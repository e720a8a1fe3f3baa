"""A durable key-value store of offsets and word counters, kept as tables.

The starting entries are copied once. After that a commit writes only what changed: offsets as upserts and
counters as increments. Its cost therefore follows the batch and not the size of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.keys import (
    PATH_LAYOUT,
    OffsetKeyLayout,
    ancestors,
    as_number,
    counter_key,
)
from wordweir.operators.counters import split_counters
from wordweir.operators.keyed import make_reducer
from wordweir.operators.offsets import raise_if_malformed
from wordweir.schemas import STORE_ENTRY_SCHEMA
from wordweir.sinks.tables import Snapshot, Table, TableSet, Transaction


def _get_latest_offsets(writes: DataFrame) -> DataFrame:
    return writes.groupBy("store_key").agg(
        F.max_by("next_offset", "sequence").alias("next_offset"),
        F.max("sequence").alias("sequence"),
    )


SEED_TABLE = Table("store_seed", STORE_ENTRY_SCHEMA)
MALFORMED_COUNTERS_TABLE = Table("store_malformed_counters", STORE_ENTRY_SCHEMA)
# A row with a null offset represents a parent node, which is created if missing and otherwise left unchanged.
OFFSETS_TABLE = Table(
    "store_offsets",
    "store_key STRING, next_offset BIGINT, sequence BIGINT",
    merge=_get_latest_offsets,
)
INCREMENTS_TABLE = Table(
    "store_increments",
    "store_key STRING, added BIGINT",
    merge=make_reducer(["store_key"], added=F.sum),
)


def seed(tables: TableSet, seed_df: DataFrame) -> None:
    """Seed a new store with its initial entries. This is a no-op if the store already has commits."""
    if tables.version() == 0:
        tables.publish(
            {SEED_TABLE: seed_df, MALFORMED_COUNTERS_TABLE: split_counters(seed_df)[1]}
        )


def upsert_offsets(
    transaction: Transaction, offsets_df: DataFrame, layout: OffsetKeyLayout
) -> None:
    """Upsert ``next_offset`` for each group, topic and partition.

    For each key, the write with the highest ``sequence`` is kept, regardless of arrival order.
    """
    upserts_df = _get_latest_offsets(
        offsets_df.withColumn("store_key", layout.offset_key())
    )
    if layout == PATH_LAYOUT:
        nodes_df = upserts_df.withColumn(
            "node",
            F.explode(F.array_append(ancestors("store_key"), F.col("store_key"))),
        )
        is_leaf = F.col("node") == F.col("store_key")
        leaf_columns = (
            F.when(is_leaf, F.col(name)).alias(name)
            for name in ("next_offset", "sequence")
        )
        upserts_df = _get_latest_offsets(
            nodes_df.select(F.col("node").alias("store_key"), *leaf_columns)
        )
    transaction.append(OFFSETS_TABLE, upserts_df)


def increment_counters(transaction: Transaction, counts_df: DataFrame) -> None:
    """Add each word's ``cnt`` to its counter. Raises MalformedStoreError if an affected counter is not numeric."""
    keyed_df = counts_df.select(
        counter_key("word").alias("store_key"), F.col("cnt").alias("added")
    )
    increments_df = transaction.append(INCREMENTS_TABLE, keyed_df)
    if transaction.has(MALFORMED_COUNTERS_TABLE):
        raise_if_malformed(
            transaction.read(MALFORMED_COUNTERS_TABLE).join(increments_df, "store_key"),
            "counters",
        )


def entries(snapshot: Snapshot, prefix: str = "") -> DataFrame:
    """Return the store's entries as ``store_key`` and ``store_value``, optionally filtered by key ``prefix``."""
    seed_df, offsets_df, increments_df = (
        snapshot.read(table).filter(F.col("store_key").startswith(prefix))
        for table in (SEED_TABLE, OFFSETS_TABLE, INCREMENTS_TABLE)
    )
    changes_df = offsets_df.unionByName(increments_df, allowMissingColumns=True)
    updated_value = F.coalesce(
        "next_offset", F.zeroifnull(as_number("store_value")) + F.col("added")
    )
    return seed_df.join(changes_df, "store_key", "full").select(
        "store_key",
        F.coalesce(updated_value.cast("string"), "store_value").alias("store_value"),
    )


def get_changed_rows(
    snapshot: Snapshot, table: Table, base_snapshot: Snapshot
) -> DataFrame:
    """Return merged ``OFFSETS_TABLE`` or ``INCREMENTS_TABLE`` rows that may have changed since ``base_snapshot``."""
    return snapshot.read(table).join(
        snapshot.read_since(table, base_snapshot).dropna(), "store_key", "left_semi"
    )

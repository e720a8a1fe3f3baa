"""Batch jobs that write tables: backfills, typed store exports, and updates that produce a new store.

Each run replaces the tables at its ``location`` in a single commit. The input stores are never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.keys import (
    KEY_LAYOUT,
    PATH_LAYOUT,
    OffsetKeyLayout,
    ancestors,
    counter_key,
    offset_key_for_row_layout,
)
from wordweir.operators.counters import (
    find_rewind_ranges,
    split_counters,
    rewind_counts,
)
from wordweir.operators.counts import count_words
from wordweir.operators.keyed import deduplicate_messages, reduce_by_key
from wordweir.operators.offsets import (
    union_stores,
    plan_migration,
    split_offsets,
    get_valid_offsets,
    upsert_entries,
)
from wordweir.operators.positions import (
    plan_offset_reset,
    renumber_offsets,
    translate_offsets,
)
from wordweir.schemas import MESSAGE_SCHEMA, STORE_ENTRY_SCHEMA
from wordweir.session import broadcast_if_small
from wordweir.sinks.tables import Table, TableSet

FLAT_STORE_TABLE = Table("kv_entries", STORE_ENTRY_SCHEMA)
TREE_STORE_TABLE = Table("tree_nodes", STORE_ENTRY_SCHEMA)
QUARANTINE_TABLE = Table("quarantine", f"{STORE_ENTRY_SCHEMA}, reason STRING")
TOPIC_TOTALS_TABLE = Table(
    "topic_totals", "topic STRING, word STRING, cnt BIGINT", sort_by=("topic",)
)
TYPED_OFFSETS_TABLE = Table(
    "offsets", "group_id STRING, topic STRING, partition_id INT, next_offset BIGINT"
)
TYPED_COUNTERS_TABLE = Table("counters", "word STRING, cnt BIGINT")
MIGRATION_TABLE = Table(
    "migration",
    f"source_key STRING, next_offset BIGINT, {STORE_ENTRY_SCHEMA}, outcome STRING",
)
RESET_TABLE = Table(
    "reset",
    "layout STRING, group_id STRING, topic STRING, partition_id INT, "
    "store_key STRING, old_value STRING, store_value STRING",
)
REWIND_TABLE = Table(
    "rewind", "word STRING, old_cnt BIGINT, removed BIGINT, cnt BIGINT"
)
MIGRATED_LOG_TABLE = Table("message_log", f"{MESSAGE_SCHEMA}, original_offset BIGINT")
OFFSET_TRANSLATION_TABLE = Table(
    "translation",
    "layout STRING, group_id STRING, topic STRING, partition_id INT, "
    "old_offset BIGINT, new_offset BIGINT, resumes_at BIGINT",
)


def backfill_counts(log: DataFrame, location: str) -> DataFrame:
    """Write and return the word counts per topic for a stored log.

    Files are sorted by topic, so a topic filter can skip other topics' pages. Large topics stay spread across
    many files, and this avoids a partition directory for each of thousands of small topics.
    """
    counts = count_words(deduplicate_messages(log, "msg_value"), "topic")
    return (
        TableSet(log.sparkSession, location)
        .publish({TOPIC_TOTALS_TABLE: counts})
        .read(TOPIC_TOTALS_TABLE)
    )


def read_topic_totals(spark: SparkSession, location: str, topic: str) -> DataFrame:
    """Read ``word`` and ``cnt`` for one topic from the table written by ``backfill_counts``."""
    return (
        TableSet(spark, location)
        .read(TOPIC_TOTALS_TABLE)
        .filter(F.col("topic") == topic)
        .drop("topic")
    )


def export_offsets(
    entries: DataFrame, layout: OffsetKeyLayout, location: str
) -> DataFrame:
    """Write and return every group's offsets. Invalid offsets are quarantined, never defaulted to 0."""
    return _publish_with_quarantine(
        location, TYPED_OFFSETS_TABLE, *split_offsets(entries, layout)
    )


def export_counters(flat_store: DataFrame, location: str) -> DataFrame:
    """Write and return the word counters. Malformed ones go to the quarantine table."""
    return _publish_with_quarantine(
        location, TYPED_COUNTERS_TABLE, *split_counters(flat_store)
    )


def _publish_with_quarantine(
    location: str, table: Table, valid: DataFrame, invalid: DataFrame
) -> DataFrame:
    return (
        TableSet(valid.sparkSession, location)
        .publish({table: valid, QUARANTINE_TABLE: invalid})
        .read(table)
    )


def migrate_offsets(
    tree_store: DataFrame, flat_store: DataFrame, location: str
) -> DataFrame:
    """Write the flat store with the hierarchical store's offsets added, and return each offset's outcome."""
    transaction = TableSet(flat_store.sparkSession, location).begin()
    report = transaction.replace(
        MIGRATION_TABLE, plan_migration(tree_store, flat_store)
    )
    inserted = report.filter(F.col("outcome") == "inserted").select(*flat_store.columns)
    transaction.replace(FLAT_STORE_TABLE, flat_store.unionByName(inserted))
    transaction.commit()
    return report


def reset_offsets(
    subscriptions: DataFrame,
    log: DataFrame,
    flat_store: DataFrame,
    tree_store: DataFrame,
    time: datetime,
    location: str,
) -> DataFrame:
    """Write both stores with every subscription reset to ``time``, and return the old and new offsets."""
    transaction = TableSet(log.sparkSession, location).begin()
    report = transaction.replace(
        RESET_TABLE,
        plan_offset_reset(
            subscriptions, log, union_stores(flat_store, tree_store), time
        ),
    )

    def get_updates(layout: OffsetKeyLayout) -> DataFrame:
        # Subscription keys can collide if names contain a separator; take the lowest offset so no message is skipped.
        layout_rows = report.filter(F.col("layout") == layout.name)
        return reduce_by_key(
            layout_rows,
            ["store_key"],
            store_value=lambda value: F.min(value.cast("long")).cast("string"),
        )

    updated_tree = upsert_entries(tree_store, get_updates(PATH_LAYOUT))
    ancestor_keys = (
        get_updates(PATH_LAYOUT)
        .select(F.explode(ancestors("store_key")).alias("store_key"))
        .distinct()
    )
    transaction.replace(
        FLAT_STORE_TABLE, upsert_entries(flat_store, get_updates(KEY_LAYOUT))
    )
    transaction.replace(
        TREE_STORE_TABLE, updated_tree.join(ancestor_keys, "store_key", "full")
    )
    transaction.commit()
    return report.drop("layout")


def migrate_log(
    log: DataFrame, flat_store: DataFrame, tree_store: DataFrame, location: str
) -> DataFrame:
    """Write the log renumbered from offset zero for a new cluster, and both stores with translated offsets.

    The stores and the complete log are committed atomically. Returns the translation of each stored offset.
    """
    transaction = TableSet(log.sparkSession, location).begin()
    renumbered = transaction.replace(MIGRATED_LOG_TABLE, renumber_offsets(log))
    report = transaction.replace(
        OFFSET_TRANSLATION_TABLE,
        translate_offsets(get_valid_offsets(flat_store, tree_store), renumbered),
    )
    entry_columns = {
        "store_key": offset_key_for_row_layout(),
        "store_value": F.col("new_offset").cast("string"),
    }
    for table, entries, layout in (
        (FLAT_STORE_TABLE, flat_store, KEY_LAYOUT),
        (TREE_STORE_TABLE, tree_store, PATH_LAYOUT),
    ):
        layout_rows = report.filter(F.col("layout") == layout.name)
        transaction.replace(
            table, upsert_entries(entries, layout_rows.withColumns(entry_columns))
        )
    transaction.commit()
    return report


def rewind_counters(
    log: DataFrame,
    flat_store: DataFrame,
    group: str,
    topic: str,
    time: datetime,
    location: str,
) -> DataFrame:
    """Write the flat store rolled back to before ``group`` consumed the messages that arrived at or after ``time``.

    Counters and offsets are rewound together, so replaying those messages does not double-count them. Returns
    the changed counters.
    """
    ranges = broadcast_if_small(find_rewind_ranges(log, flat_store, group, topic, time))
    transaction = TableSet(log.sparkSession, location).begin()
    report = transaction.replace(
        REWIND_TABLE,
        rewind_counts(log.filter(F.col("topic") == topic), flat_store, ranges),
    )
    counters = report.select(counter_key("word"), F.col("cnt").cast("string"))
    offsets = ranges.select(
        KEY_LAYOUT.offset_key(F.lit(group)), F.col("from_offset").cast("string")
    )
    transaction.replace(
        FLAT_STORE_TABLE,
        upsert_entries(
            flat_store, counters.union(offsets).toDF("store_key", "store_value")
        ),
    )
    transaction.commit()
    return report

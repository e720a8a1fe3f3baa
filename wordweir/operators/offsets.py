"""Parse, validate and convert the consumer group offsets held in offset stores.

A store is a table of ``store_key`` and ``store_value``. A stored offset is the next offset to read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.errors import MalformedStoreError
from wordweir.functions.keys import (
    KEY_LAYOUT,
    PATH_LAYOUT,
    OffsetKeyLayout,
    as_number,
    as_partition,
    is_counter_key,
)
from wordweir.operators.keyed import top_n_by_key
from wordweir.schemas import GROUP_PARTITION_COLUMNS, PARTITION_COLUMNS
from wordweir.session import broadcast_if_small


def union_stores(flat_store: DataFrame, tree_store: DataFrame) -> DataFrame:
    """Union the flat and hierarchical stores, tagging each entry with its ``layout``."""
    return flat_store.withColumn("layout", F.lit(KEY_LAYOUT.name)).unionByName(
        tree_store.withColumn("layout", F.lit(PATH_LAYOUT.name))
    )


def split_offsets(
    entries: DataFrame, layout: OffsetKeyLayout
) -> tuple[DataFrame, DataFrame]:
    """Split all groups' offset entries into valid, typed offsets and invalid entries with a ``reason``."""
    key = F.col("store_key")
    parsed = entries.filter(
        ~is_counter_key(key) & key.rlike(layout.pattern)
    ).withColumns(
        {
            "group_id": F.regexp_extract(key, layout.pattern, 1),
            "topic": F.regexp_extract(key, layout.pattern, 2),
            "partition_id": as_partition(layout.suffix(key)),
            "next_offset": as_number("store_value"),
            "reason": _invalid_offset_reason(layout),
        }
    )
    valid = parsed.filter(F.col("reason").isNull()).select(
        *GROUP_PARTITION_COLUMNS, "next_offset"
    )
    return valid, parsed.filter(F.col("reason").isNotNull()).select(
        "store_key", "store_value", "reason"
    )


def get_valid_offsets(flat_store: DataFrame, tree_store: DataFrame) -> DataFrame:
    """Return the valid offsets from both stores."""
    flat_offsets, tree_offsets = (
        split_offsets(entries, layout)[0].select(
            F.lit(layout.name).alias("layout"), "*"
        )
        for entries, layout in ((flat_store, KEY_LAYOUT), (tree_store, PATH_LAYOUT))
    )
    return flat_offsets.unionByName(tree_offsets)


def filter_group_offset_entries(
    entries: DataFrame,
    layout: OffsetKeyLayout,
    group: str,
    topics: Sequence[str] | None,
) -> DataFrame:
    """Filter to entries under a group's ``topics`` (all if None), parsing topic and partition from ``store_key``.

    ``topic`` is null for keys nested deeper than an offset key, and ``partition_id`` is null unless the
    key exactly matches the partition's canonical offset key.
    """
    prefix = layout.group_prefix(group)
    key = F.col("store_key")
    prefixes = [prefix]
    topic = layout.parent(F.substr(key, F.lit(len(prefix) + 1)))
    if topics is not None:
        prefixes = [f"{prefix}{name}{layout.separator}" for name in topics]
        topic = F.when(topic.isin(list(topics)), topic)
    partition_id = layout.suffix(key).try_cast("int")
    is_canonical = F.col("topic").isNotNull() & (
        partition_id.cast("string") == layout.suffix(key)
    )
    return (
        entries.filter(reduce(or_, map(key.startswith, prefixes), F.lit(False)))
        .withColumn("topic", topic)
        .withColumn("partition_id", F.when(is_canonical, partition_id))
    )


def load_positions(
    entries: DataFrame,
    layout: OffsetKeyLayout,
    group: str,
    topics: Sequence[str] | None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a group's ``next_offset`` per partition, raising MalformedStoreError on invalid offsets.

    Keys under a topic that do not identify a partition are ignored. With ``strict`` they also raise, except for
    zero-padded partition IDs, which are accepted. If several keys then map to one partition, the shortest is used.
    """
    positions = broadcast_if_small(
        _get_stored_positions(entries, layout, group, topics)
    )
    has_partition = F.col("partition_id").isNotNull()
    has_offset = F.col("next_offset").isNotNull()
    has_numeric_suffix = F.col("topic").isNotNull() & layout.suffix("store_key").rlike(
        r"\A[0-9]{1,9}\z"
    )
    is_malformed = (
        ~(has_numeric_suffix & has_offset) if strict else has_partition & ~has_offset
    )
    raise_if_malformed(positions.filter(is_malformed), f"offsets of group {group!r}")
    if strict and not positions.filter(~has_partition).isEmpty():
        normalized = positions.withColumn(
            "partition_id", layout.suffix("store_key").cast("int")
        )
        positions = broadcast_if_small(
            top_n_by_key(normalized, PARTITION_COLUMNS, [F.length("store_key")], 1)
        )
    return positions.filter(has_partition).select(*PARTITION_COLUMNS, "next_offset")


def get_listed_positions(
    entries: DataFrame,
    layout: OffsetKeyLayout,
    group: str,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Return a group's stored positions. ``next_offset`` is null where the stored value is not a valid offset."""
    positions = _get_stored_positions(entries, layout, group, topics).filter(
        F.col("partition_id").isNotNull()
    )
    return broadcast_if_small(positions.select(*PARTITION_COLUMNS, "next_offset"))


def _get_stored_positions(
    entries: DataFrame,
    layout: OffsetKeyLayout,
    group: str,
    topics: Sequence[str] | None,
) -> DataFrame:
    with_values = entries.filter(F.col("store_value").isNotNull()).withColumn(
        "next_offset", as_number("store_value")
    )
    return filter_group_offset_entries(with_values, layout, group, topics)


def raise_if_malformed(malformed: DataFrame, description: str) -> None:
    """Raise MalformedStoreError with a sample of the entries if ``malformed`` is not empty."""
    examples = [
        f"{entry.store_key!r} = {entry.store_value!r}" for entry in malformed.take(5)
    ]
    if examples:
        raise MalformedStoreError(f"malformed {description}: {', '.join(examples)}")


def find_invalid_entries(
    flat_store: DataFrame, tree_store: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return invalid counters and invalid offsets of subscribed groups, each with a ``reason``."""
    findings = flat_store.filter(
        is_counter_key("store_key") & as_number("store_value").isNull()
    ).select(
        F.lit(KEY_LAYOUT.name).alias("layout"),
        "store_key",
        "store_value",
        F.lit("bad_counter").alias("reason"),
    )
    for entries, layout in (
        (flat_store.filter(~is_counter_key("store_key")), KEY_LAYOUT),
        (tree_store, PATH_LAYOUT),
    ):
        subscribed = subscriptions.filter(F.col("layout") == layout.name).select(
            layout.topic_key().alias("parent")
        )
        with_reason = entries.withColumns(
            {
                "parent": layout.parent("store_key"),
                "reason": _invalid_offset_reason(layout),
            }
        )
        findings = findings.unionByName(
            with_reason.filter(F.col("reason").isNotNull())
            .join(subscribed, "parent", "left_semi")
            .select(
                F.lit(layout.name).alias("layout"), "store_key", "store_value", "reason"
            )
        )
    return findings


def build_offset_inventory(offsets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarize the partitions with stored offsets and the subscription status per layout, group and topic."""
    keys = ["layout", "group_id", "topic"]
    inventory = offsets.groupBy(*keys).agg(
        F.count("*").alias("partition_count"),
        F.sort_array(F.collect_list("partition_id")).alias("partition_ids"),
        (F.max("partition_id") == F.count("*") - 1).alias("contiguous"),
    )
    subscribed = (
        subscriptions.select(*keys).distinct().withColumn("subscribed", F.lit(True))
    )
    return inventory.join(subscribed, keys, "left").fillna({"subscribed": False})


def positions_as_json(offsets: DataFrame) -> DataFrame:
    """Serialize offsets per layout and group as ``{"topic":{"partition":offset}}`` for a stream reader."""

    def collect_sorted_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))

    topics = offsets.groupBy("layout", "group_id", "topic").agg(
        F.to_json(
            F.create_map("topic", collect_sorted_map("partition_id", "next_offset"))
        ).alias("json"),
        F.count("*").alias("partition_count"),
    )
    json_member = F.substring("json", 2, F.length("json") - 2)
    json_members = F.sort_array(
        F.collect_list(F.struct("topic", json_member.alias("member")))
    )["member"]
    return topics.groupBy("layout", "group_id").agg(
        F.concat(F.lit("{"), F.array_join(json_members, ","), F.lit("}")).alias(
            "positions"
        ),
        F.sum("partition_count").alias("partition_count"),
    )


def scan_prefixes(flat_store: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``prefixes`` to the entries whose key starts with its ``prefix``, which must contain a colon.

    Each key is truncated to the few distinct lengths of the prefixes that share its first segment, then
    equi-joined. This avoids a cross join of keys and prefixes.
    """
    prefix_lengths = prefixes.select(
        F.substring_index("prefix", ":", 1).alias("first_name"),
        F.length("prefix").alias("length"),
    ).distinct()
    return (
        flat_store.withColumn("first_name", F.substring_index("store_key", ":", 1))
        .join(prefix_lengths, "first_name")
        .filter(F.length("store_key") >= F.col("length"))
        .select(
            "store_key", "store_value", F.left("store_key", "length").alias("prefix")
        )
        .join(prefixes, "prefix")
    )


def scan_subscription_keys(
    flat_store: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the entries matching each ``<group>:<topic>`` prefix. ``own_key`` is false for prefix collisions."""
    prefixes = (
        subscriptions.filter(F.col("layout") == KEY_LAYOUT.name)
        .select("group_id", "topic")
        .distinct()
    )
    return scan_prefixes(
        flat_store, prefixes.withColumn("prefix", KEY_LAYOUT.topic_key())
    ).select(
        "group_id",
        "topic",
        "store_key",
        KEY_LAYOUT.suffix("store_key").alias("suffix"),
        "store_value",
        (KEY_LAYOUT.parent("store_key") == F.col("prefix")).alias("own_key"),
    )


def plan_migration(tree_store: DataFrame, flat_store: DataFrame) -> DataFrame:
    """Plan an insert-only migration from the hierarchical store to the flat store, with an ``outcome`` per offset."""
    offsets = split_offsets(tree_store, PATH_LAYOUT)[0].withColumn(
        "store_key", KEY_LAYOUT.offset_key()
    )
    is_ambiguous = (
        F.col("group_id").contains(":")
        | F.col("topic").contains(":")
        | is_counter_key("store_key")
    )
    outcome = (
        F.when(is_ambiguous, "refused")
        .when(F.col("store_value").isNull(), "inserted")
        .when(as_number("store_value") == F.col("next_offset"), "same")
        .otherwise("conflict")
    )
    return offsets.join(
        flat_store.filter(~is_counter_key("store_key")), "store_key", "left"
    ).select(
        PATH_LAYOUT.offset_key().alias("source_key"),
        "next_offset",
        "store_key",
        F.when(
            ~is_ambiguous,
            F.coalesce("store_value", F.col("next_offset").cast("string")),
        ).alias("store_value"),
        outcome.alias("outcome"),
    )


def upsert_entries(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``entries`` by ``store_key``, leaving other entries unchanged."""
    updates = updates.select("store_key", "store_value")
    return entries.join(updates, "store_key", "left_anti").unionByName(updates)


def _invalid_offset_reason(layout: OffsetKeyLayout) -> Column:
    return (
        F.when(as_partition(layout.suffix("store_key")).isNull(), "bad_partition")
        .when(F.col("store_value").isNull(), "no_value")
        .when(as_number("store_value").isNull(), "bad_offset")
    )

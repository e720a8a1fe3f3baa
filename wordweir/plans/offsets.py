"""Queries that load, validate, commit and migrate stored offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordweir.functions.keys import KEY_LAYOUT, PATH_LAYOUT, OffsetKeyLayout
from wordweir.maintenance import export_offsets, migrate_offsets
from wordweir.operators import offsets
from wordweir.plans import sql
from wordweir.session import new_work_path
from wordweir.sinks import store
from wordweir.sources.tables import read_stores, read_table, stream_table
from wordweir.streaming.consumers import CommitApplier


def offsets_load_path_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every group's offsets from the hierarchical store, quarantining invalid nodes."""
    return export_offsets(
        read_table(spark, data_dir, "tree_nodes"),
        PATH_LAYOUT,
        new_work_path(spark, "offsets"),
    )


OFFSETS_LOAD_PATH_LAYOUT_SQL = sql.build_statement(
    "SELECT group_id, topic, partition_id, next_offset FROM offsets WHERE layout = 'path'",
    sql.OFFSETS_CTE,
)


def offsets_load_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every group's offsets from the flat store, quarantining invalid entries."""
    return export_offsets(
        read_table(spark, data_dir, "kv_entries"),
        KEY_LAYOUT,
        new_work_path(spark, "offsets"),
    )


OFFSETS_LOAD_KEY_LAYOUT_SQL = sql.build_statement(
    "SELECT group_id, topic, partition_id, next_offset FROM offsets WHERE layout = 'key'",
    sql.OFFSETS_CTE,
)


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid stored offsets and counters, with the reason each failed validation."""
    return offsets.find_invalid_entries(
        *read_stores(spark, data_dir), read_table(spark, data_dir, "subscriptions")
    )


STORE_VALIDATION_SQL = f"""
    WITH candidates AS (
        SELECT DISTINCT s.layout, store_key, store_value, suffix
        FROM (SELECT 'key' AS layout, *, string_split(store_key, ':')[-1] AS suffix
              FROM kv_entries WHERE NOT starts_with(store_key, 'wordcount:')
              UNION ALL SELECT 'path', *, string_split(store_key, '/')[-1] FROM tree_nodes) e
        JOIN subscriptions s ON s.layout = e.layout AND left(store_key, length(store_key) - length(suffix)) =
            if(s.layout = 'key', group_id || ':' || topic || ':',
               '/consumers/' || group_id || '/offsets/' || topic || '/'))
    SELECT layout, store_key, store_value,
           CASE WHEN NOT regexp_full_match(suffix, '0|[1-9][0-9]{{0,8}}') THEN 'bad_partition'
                WHEN store_value IS NULL THEN 'no_value'
                WHEN {sql.number("store_value")} IS NULL THEN 'bad_offset' END AS reason
    FROM candidates WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'key', store_key, store_value, 'bad_counter' FROM kv_entries
    WHERE starts_with(store_key, 'wordcount:') AND {sql.number("store_value")} IS NULL"""


def offsets_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions with a stored offset per group and topic, and whether the group is still subscribed."""
    stored_offsets = offsets.get_valid_offsets(*read_stores(spark, data_dir))
    return offsets.build_offset_inventory(
        stored_offsets, read_table(spark, data_dir, "subscriptions")
    )


OFFSETS_INVENTORY_SQL = sql.build_statement(
    """
    SELECT *, partition_ids = range(partition_count) AS contiguous,
           EXISTS (FROM subscriptions s WHERE s.layout = o.layout AND s.group_id = o.group_id AND s.topic = o.topic)
               AS subscribed
    FROM (SELECT layout, group_id, topic, count(*) AS partition_count,
                 list(partition_id ORDER BY partition_id) AS partition_ids
          FROM offsets GROUP BY ALL) o""",
    sql.OFFSETS_CTE,
)


def store_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys matching each subscription's prefix, flagging matches that belong to another topic."""
    kv_entries = read_table(spark, data_dir, "kv_entries")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return offsets.scan_subscription_keys(kv_entries, subscriptions)


STORE_PREFIX_SCAN_SQL = """
    SELECT group_id, topic, store_key, string_split(store_key, ':')[-1] AS suffix, store_value,
           store_key = prefix || ':' || suffix AS own_key
    FROM (SELECT DISTINCT group_id, topic, group_id || ':' || topic AS prefix FROM subscriptions WHERE layout = 'key')
    JOIN kv_entries ON split_part(store_key, ':', 1) = split_part(prefix, ':', 1) AND starts_with(store_key, prefix)"""


def _apply_journal(
    spark: SparkSession, data_dir: str, layout: OffsetKeyLayout, store_table: str
) -> DataFrame:
    job = CommitApplier(spark, new_work_path(spark, "committed-offsets"), layout)
    store.seed(job.tables, read_table(spark, data_dir, store_table))
    job.run(stream_table(spark, data_dir, "offset_commits"))
    return job.entries()


def offsets_commit_path_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the commit journal to the hierarchical store, creating missing parent nodes, and return all entries."""
    return _apply_journal(spark, data_dir, PATH_LAYOUT, "tree_nodes")


OFFSETS_COMMIT_PATH_LAYOUT_SQL = """
    WITH written AS (
        SELECT '/consumers/' || group_id || '/offsets/' || topic || '/' || partition_id AS store_key,
               arg_max(until_offset, commit_id)::VARCHAR AS store_value
        FROM offset_commits WHERE layout = 'path' GROUP BY ALL),
    nodes AS (SELECT * FROM written UNION ALL SELECT * FROM tree_nodes ANTI JOIN written USING (store_key)),
    parents AS (
        SELECT DISTINCT array_to_string(names[1:depth], '/') AS store_key
        FROM (SELECT string_split(store_key, '/') AS names, unnest(range(2, len(names))) AS depth FROM written))
    SELECT * FROM nodes UNION ALL SELECT store_key, NULL FROM parents ANTI JOIN nodes USING (store_key)"""


def offsets_commit_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the commit journal to the flat store and return all entries."""
    return _apply_journal(spark, data_dir, KEY_LAYOUT, "kv_entries")


OFFSETS_COMMIT_KEY_LAYOUT_SQL = """
    WITH written AS (
        SELECT group_id || ':' || topic || ':' || partition_id AS store_key,
               arg_max(until_offset, commit_id)::VARCHAR AS store_value
        FROM offset_commits WHERE layout = 'key' GROUP BY ALL)
    SELECT * FROM written UNION ALL SELECT * FROM kv_entries ANTI JOIN written USING (store_key)"""


def offsets_migrate_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all offsets from the hierarchical store to the flat store without overwriting, and report each outcome."""
    kv_entries, tree_nodes = read_stores(spark, data_dir)
    return migrate_offsets(
        tree_nodes, kv_entries, new_work_path(spark, "migrated-store")
    )


OFFSETS_MIGRATE_LAYOUT_SQL = sql.build_statement(
    f"""
    SELECT source_key, next_offset, target AS store_key,
           CASE outcome WHEN 'refused' THEN NULL WHEN 'inserted' THEN next_offset::VARCHAR ELSE existing END
               AS store_value,
           outcome
    FROM (SELECT o.store_key AS source_key, next_offset, target, store_value AS existing,
                 CASE WHEN contains(group_id || topic, ':') OR group_id = 'wordcount' THEN 'refused'
                      WHEN k.store_key IS NULL THEN 'inserted'
                      WHEN {sql.number("store_value")} = next_offset THEN 'same'
                      ELSE 'conflict' END AS outcome
          FROM (SELECT *, group_id || ':' || topic || ':' || partition_id AS target FROM offsets) o
          LEFT JOIN kv_entries k ON k.store_key = target WHERE layout = 'path')""",
    sql.OFFSETS_CTE,
)


def start_positions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each group's stored offsets as JSON starting offsets for a stream reader."""
    return offsets.positions_as_json(
        offsets.get_valid_offsets(*read_stores(spark, data_dir))
    )


START_POSITIONS_JSON_SQL = sql.build_statement(
    """
    SELECT layout, group_id,
           '{' || string_agg(to_json(topic)::VARCHAR || ':{' || members || '}', ',' ORDER BY topic) || '}' AS positions,
           sum(n)::BIGINT AS partition_count
    FROM (SELECT layout, group_id, topic, count(*) AS n,
                 string_agg('"' || partition_id || '":' || next_offset, ',' ORDER BY partition_id) AS members
          FROM offsets GROUP BY ALL)
    GROUP BY ALL""",
    sql.OFFSETS_CTE,
)

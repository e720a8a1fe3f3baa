"""Queries for consumer group offsets, lag and resume planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.keys import KEY_LAYOUT
from wordweir.maintenance import reset_offsets
from wordweir.operators import positions
from wordweir.operators.commits import compute_lag_at_commit
from wordweir.operators.offsets import union_stores, load_positions, get_valid_offsets
from wordweir.plans import sql
from wordweir.session import new_work_path
from wordweir.sources.messages import skip_consumed
from wordweir.sources.tables import read_stores, read_table

RESET_TO = datetime.fromisoformat("2025-03-14 23:59:00+00:00")
CATCH_UP_LIMIT = 100


def resume_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's start offset (stored or from its reset policy) and backlog per partition."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    log = read_table(spark, data_dir, "message_log")
    return positions.plan_consumer_resume(
        subscriptions, log, union_stores(*read_stores(spark, data_dir))
    )


RESUME_ALL_GROUPS_SQL = sql.build_statement(
    f"""
    starts AS (
        SELECT group_id, topic, partition_id,
               CASE WHEN {sql.number("store_value")} IS NOT NULL THEN 'stored'
                    WHEN store_value IS NOT NULL THEN 'invalid'
                    WHEN reset_policy = 'smallest' THEN 'earliest' ELSE 'latest' END AS origin,
               CASE origin WHEN 'stored' THEN {sql.number("store_value")}
                           WHEN 'earliest' THEN first_offset
                           WHEN 'latest' THEN coalesce(
                               (SELECT max(msg_offset) + 1 FROM messages m
                                WHERE m.topic = s.topic AND m.partition_id = s.partition_id
                                  AND arrived_at < subscribed_at), first_offset) END AS start_offset
        FROM subscribed_partitions s)
    SELECT s.*, count(msg_offset) AS messages, coalesce(max(msg_offset) + 1, start_offset) AS next_offset
    FROM starts s
    LEFT JOIN messages m ON m.topic = s.topic AND m.partition_id = s.partition_id AND msg_offset >= start_offset
    GROUP BY group_id, s.topic, s.partition_id, origin, start_offset""",
    sql.MESSAGES_CTE,
    sql.SUBSCRIBED_PARTITIONS_CTE,
)


def offsets_reset_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset every subscription's offsets to a timestamp and write updated copies of both stores."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    log = read_table(spark, data_dir, "message_log")
    flat_store, tree_store = read_stores(spark, data_dir)
    return reset_offsets(
        subscriptions,
        log,
        flat_store,
        tree_store,
        RESET_TO,
        new_work_path(spark, "reset-stores"),
    )


OFFSETS_RESET_TO_TIME_SQL = sql.build_statement(
    f"""
    SELECT group_id, topic, partition_id, store_key, s.store_value AS old_value,
           coalesce(first_since, end_offset)::VARCHAR AS store_value
    FROM subscribed_partitions s
    LEFT JOIN (SELECT topic, partition_id, min(msg_offset) AS first_since FROM message_log
               WHERE arrived_at >= {sql.instant(RESET_TO)} GROUP BY ALL) USING (topic, partition_id)
    WHERE layout IN ('key', 'path')""",
    sql.SUBSCRIBED_PARTITIONS_CTE,
)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for every stored offset and flag offsets outside the retained log."""
    return positions.compute_consumer_lag(
        get_valid_offsets(*read_stores(spark, data_dir)),
        read_table(spark, data_dir, "message_log"),
    )


CONSUMER_LAG_SQL = sql.build_statement(
    """
    SELECT layout, group_id, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
           count(*) FILTER (msg_offset >= next_offset) AS pending,
           make_timestamp(min(epoch_us(arrived_at)) FILTER (msg_offset >= next_offset)) AS oldest_pending,
           CASE WHEN end_offset IS NULL THEN 'no_messages' WHEN next_offset < min(msg_offset) THEN 'expired'
                WHEN next_offset > end_offset THEN 'ahead' ELSE 'ok' END AS status
    FROM offsets LEFT JOIN messages USING (topic, partition_id)
    GROUP BY layout, group_id, topic, partition_id, next_offset""",
    sql.MESSAGES_CTE,
    sql.OFFSETS_CTE,
)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag behind the partition's end offset at every commit."""
    return compute_lag_at_commit(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "message_log"),
    )


CONSUMER_LAG_HISTORY_SQL = sql.build_statement(
    """
    ends AS (
        SELECT topic, partition_id, arrived_at,
               max(max(msg_offset)) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) + 1 AS end_offset
        FROM message_log GROUP BY topic, partition_id, arrived_at)
    SELECT commit_id, group_id, c.topic, c.partition_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
           end_offset, if(end_offset < until_offset, 0, end_offset - until_offset) AS behind
    FROM commits c
    ASOF LEFT JOIN ends e ON e.topic = c.topic AND e.partition_id = c.partition_id AND c.committed_at >= arrived_at""",
    sql.COMMITS_CTE,
)


def safe_truncation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset all subscribers have reached in each partition, and the group blocking further truncation."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    log = read_table(spark, data_dir, "message_log")
    return positions.get_truncation_offsets(
        subscriptions, log, union_stores(*read_stores(spark, data_dir))
    )


SAFE_TRUNCATION_POINTS_SQL = sql.build_statement(
    f"""
    slowest AS (
        SELECT topic, partition_id, coalesce({sql.number("store_value")}, first_offset) AS safe_offset,
               group_id AS slowest_group
        FROM subscribed_partitions
        QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY safe_offset, group_id) = 1)
    SELECT topic, partition_id, safe_offset, slowest_group, count(*) FILTER (msg_offset < safe_offset) AS removable,
           count(*) FILTER (msg_offset >= safe_offset) AS retained
    FROM slowest JOIN messages USING (topic, partition_id) GROUP BY ALL""",
    sql.MESSAGES_CTE,
    sql.SUBSCRIBED_PARTITIONS_CTE,
)


def rate_limited_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ``chatter`` backlog of group ``relay-b`` into offset ranges of up to 100 messages per partition."""
    stored_offsets = load_positions(
        read_table(spark, data_dir, "kv_entries"), KEY_LAYOUT, "relay-b", ["chatter"]
    )
    log = skip_consumed(
        read_table(spark, data_dir, "message_log").filter(F.col("topic") == "chatter"),
        stored_offsets,
    )
    return positions.split_offset_ranges(
        positions.resume_from(log, stored_offsets), CATCH_UP_LIMIT
    ).drop("topic")


RATE_LIMITED_CATCH_UP_SQL = sql.build_statement(
    f"""
    SELECT round_no, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
           count(*) AS messages
    FROM (SELECT partition_id, msg_offset,
                 (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // {CATCH_UP_LIMIT} AS round_no
          FROM messages LEFT JOIN kv_entries ON store_key = 'relay-b:chatter:' || partition_id
          WHERE topic = 'chatter' AND coalesce(msg_offset >= {sql.number("store_value")}, true))
    GROUP BY ALL""",
    sql.MESSAGES_CTE,
)

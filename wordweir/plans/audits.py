"""Audits of the message log and the consumers' offset commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordweir.operators import commits, health
from wordweir.plans import sql
from wordweir.session import new_work_path
from wordweir.sources.tables import read_table, stream_table
from wordweir.streaming.deadlines import CommitDeadlineMonitor, union_event_streams

DEADLINE_SECONDS = 60

_READS = """
reads AS (
    SELECT group_id, topic, partition_id, msg_offset, count(*) AS n
    FROM commits JOIN messages USING (topic, partition_id)
    WHERE msg_offset >= from_offset AND msg_offset < until_offset GROUP BY ALL)"""


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls, blank lines, empty words and oversized content that distort each topic's word counts."""
    return health.audit_payloads(read_table(spark, data_dir, "message_log"))


PAYLOAD_AUDIT_SQL = sql.build_statement(
    """
    SELECT topic, total AS messages, null_values, blank_values, coalesce(words, 0) AS words,
           coalesce(empty_words, 0) AS empty_words, most_words, coalesce(longest_word, 0) AS longest_word
    FROM (SELECT topic, count(*) AS total, count(*) FILTER (msg_value IS NULL) AS null_values,
                 count(*) FILTER (regexp_full_match(msg_value, ' +')) AS blank_values,
                 coalesce(max(len(words)), 0) AS most_words
          FROM messages GROUP BY topic)
    LEFT JOIN (SELECT topic, count(*) AS words, count(*) FILTER (word = '') AS empty_words,
                      max(length(word)) AS longest_word
               FROM occurrences GROUP BY topic) USING (topic)""",
    sql.MESSAGES_CTE,
)


def log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered messages and offset gaps per partition."""
    return health.audit_offsets(read_table(spark, data_dir, "message_log"))


LOG_INTEGRITY_SQL = """
    SELECT topic, partition_id, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
           min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset, count(*) FILTER (hole > 0) AS holes,
           sum(hole)::BIGINT AS missing, max(hole) AS largest_hole
    FROM (SELECT topic, partition_id, msg_offset, count(*) AS copies,
                 coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS hole
          FROM message_log GROUP BY topic, partition_id, msg_offset
          WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset))
    GROUP BY ALL"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load relative to its topic's mean, and its most frequent message key."""
    return health.compute_partition_skew(read_table(spark, data_dir, "message_log"))


PARTITION_SKEW_SQL = sql.build_statement(
    """
    SELECT topic, partition_id, total AS messages, total / avg(total) OVER (PARTITION BY topic) AS load_ratio,
           msg_key AS top_key, coalesce(n, 0) AS top_key_messages
    FROM (SELECT topic, partition_id, count(*) AS total FROM messages GROUP BY ALL)
    LEFT JOIN (SELECT topic, partition_id, msg_key, count(*) AS n FROM messages WHERE msg_key IS NOT NULL
               GROUP BY topic, partition_id, msg_key
               QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, msg_key) = 1)
    USING (topic, partition_id)""",
    sql.MESSAGES_CTE,
)


def commit_rewinds_and_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits whose offset range does not start where the consumer's previous commit ended."""
    return commits.find_discontinuities(read_table(spark, data_dir, "offset_commits"))


COMMIT_REWINDS_AND_SKIPS_SQL = sql.build_statement(
    """
    SELECT *, if(from_offset < previous_until, 'rewind', 'skip') AS kind, abs(from_offset - previous_until) AS distance
    FROM (SELECT commit_id, layout, group_id, topic, partition_id,
                 lag(until_offset) OVER (PARTITION BY layout, group_id, topic, partition_id ORDER BY commit_id)
                     AS previous_until,
                 from_offset
          FROM commits)
    WHERE from_offset <> previous_until""",
    sql.COMMITS_CTE,
)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consumer group processed every message in its partitions exactly once."""
    offset_commits = read_table(spark, data_dir, "offset_commits")
    log = read_table(spark, data_dir, "message_log")
    return commits.audit_delivery(offset_commits, log)


DELIVERY_AUDIT_SQL = sql.build_statement(
    """
    spans AS (
        SELECT group_id, topic, partition_id, min(from_offset) AS low, max(until_offset) AS high
        FROM commits GROUP BY ALL),
    considered AS (
        SELECT s.*, msg_offset FROM spans s
        LEFT JOIN messages m
        ON m.topic = s.topic AND m.partition_id = s.partition_id AND msg_offset >= low AND msg_offset < high)
    SELECT group_id, topic, partition_id, count(msg_offset) - count(n) AS missed,
           count(*) FILTER (n = 1) AS read_once, count(*) FILTER (n > 1) AS read_again,
           coalesce(sum(n - 1), 0)::BIGINT AS extra_reads
    FROM considered LEFT JOIN reads USING (group_id, topic, partition_id, msg_offset) GROUP BY ALL""",
    sql.MESSAGES_CTE,
    sql.COMMITS_CTE,
    _READS,
)


def replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much ranges that were read again inflate each group's word counters."""
    offset_commits = read_table(spark, data_dir, "offset_commits")
    log = read_table(spark, data_dir, "message_log")
    return commits.find_overcounted_words(offset_commits, log)


REPLAY_OVERCOUNT_SQL = sql.build_statement(
    """
    SELECT group_id, word, sum(n - 1)::BIGINT AS overcount
    FROM reads JOIN occurrences USING (topic, partition_id, msg_offset) WHERE n > 1 GROUP BY ALL""",
    sql.MESSAGES_CTE,
    sql.COMMITS_CTE,
    _READS,
)


def commit_deadline_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that missed the one-minute commit deadline, per subscription and minute."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    job = CommitDeadlineMonitor(
        spark, new_work_path(spark, "deadlines"), subscriptions, DEADLINE_SECONDS
    )
    job.run(
        union_event_streams(
            stream_table(spark, data_dir, "message_log"),
            stream_table(spark, data_dir, "offset_commits"),
        )
    )
    return job.result()


COMMIT_DEADLINE_MISSES_SQL = sql.build_statement(
    f"""
    in_time AS (
        SELECT DISTINCT group_id, topic, partition_id, msg_offset, true AS met
        FROM commits JOIN messages USING (topic, partition_id)
        WHERE msg_offset >= from_offset AND msg_offset < until_offset
          AND abs(epoch_us(committed_at) - epoch_us(arrived_at)) <= {DEADLINE_SECONDS} * 1000000)
    SELECT group_id, topic, {sql.to_utc_timestamp("minute_no * 60")} AS minute_start, count(*) AS owed,
           count(*) - count(met) AS missed
    FROM (SELECT DISTINCT * FROM subscriptions) JOIN messages USING (topic)
    LEFT JOIN in_time USING (group_id, topic, partition_id, msg_offset)
    WHERE arrived_at >= subscribed_at GROUP BY ALL""",
    sql.MESSAGES_CTE,
    sql.COMMITS_CTE,
)

"""Shared expressions and CTEs for the reference SQL that the queries are tested against."""

from __future__ import annotations

from datetime import datetime


def split_words(expr: str) -> str:
    """Return SQL that splits a string expression into a list of words."""
    return f"""CASE WHEN {expr} = '' THEN ['']
                    WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim({expr}, ' '), ' ') END"""


def number(expr: str) -> str:
    """Return SQL that parses a stored string as a BIGINT, yielding null if it is malformed."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def instant(time: datetime) -> str:
    """Format a datetime as a TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{time.isoformat()}'"


def to_utc_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timezone-naive timestamp in UTC."""
    return f"make_timestamp(({epoch_seconds}) * 1000000)"


def build_statement(body: str, *ctes: str) -> str:
    """Prepend the given CTEs to a query body, which may begin with additional CTEs of its own."""
    body = body.strip()
    separator = "\n" if body.startswith("SELECT") else ",\n"
    return "WITH " + ",".join(ctes) + separator + body


MESSAGES_CTE = f"""
messages AS (
    SELECT *, {split_words("msg_value")} AS words,
           floor(epoch_us(arrived_at) / 5e6)::BIGINT AS short_batch,
           floor(epoch_us(arrived_at) / 1e7)::BIGINT AS long_batch,
           floor(epoch_us(arrived_at) / 6e7)::BIGINT AS minute_no
    FROM (SELECT DISTINCT * FROM message_log)),
occurrences AS (SELECT * EXCLUDE (words, msg_value), unnest(words) AS word FROM messages)"""

COMMITS_CTE = "commits AS (SELECT DISTINCT * FROM offset_commits)"

COUNTERS_CTE = f"""
counters AS (
    SELECT substr(store_key, 11) AS word, {number("store_value")} AS cnt
    FROM kv_entries WHERE starts_with(store_key, 'wordcount:'))"""

OFFSETS_CTE = f"""
offsets AS (
    SELECT layout, group_id, topic, TRY_CAST(part AS INTEGER) AS partition_id, store_key,
           {number("store_value")} AS next_offset
    FROM (SELECT 'key' AS layout, p[1] AS group_id, p[2] AS topic, p[3] AS part, store_key, store_value
          FROM (SELECT *, string_split(store_key, ':') AS p FROM kv_entries)
          WHERE len(p) = 3 AND p[1] <> 'wordcount'
          UNION ALL
          SELECT 'path', p[3], p[5], p[6], store_key, store_value
          FROM (SELECT *, string_split(store_key, '/') AS p FROM tree_nodes)
          WHERE len(p) = 6 AND p[1] = '' AND p[2] = 'consumers' AND p[4] = 'offsets')
    WHERE group_id <> '' AND topic <> '' AND regexp_full_match(part, '0|[1-9][0-9]{{0,8}}')
      AND next_offset IS NOT NULL)"""

SUBSCRIBED_PARTITIONS_CTE = """
subscribed_partitions AS (
    SELECT *
    FROM (SELECT *, CASE layout
                        WHEN 'key' THEN group_id || ':' || topic || ':' || partition_id
                        WHEN 'path' THEN '/consumers/' || group_id || '/offsets/' || topic || '/' || partition_id
                    END AS store_key
          FROM (SELECT DISTINCT * FROM subscriptions)
          JOIN (SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
                FROM message_log GROUP BY ALL) USING (topic))
    LEFT JOIN (SELECT 'key' AS layout, * FROM kv_entries UNION ALL SELECT 'path', * FROM tree_nodes)
    USING (layout, store_key))"""

"""Exporting, auditing, rewinding and versioning durable word counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wordweir.functions.clock import SECONDS_PER_MINUTE
from wordweir.maintenance import export_counters, rewind_counters
from wordweir.operators.counters import audit_counters, rank_counts
from wordweir.plans import sql
from wordweir.session import new_work_path
from wordweir.sources.tables import read_table, stream_table
from wordweir.streaming.versions import VersionedCounters

REWIND_TO = datetime.fromisoformat("2025-03-14 23:56:00+00:00")
RETAINED_TIMES = [
    datetime.fromisoformat("2025-03-14 23:58:00+00:00"),
    datetime.fromisoformat("2025-03-15 00:01:00+00:00"),
    datetime.fromisoformat("2025-03-15 00:05:00+00:00"),
]


def counter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat store's counters to a typed table and rank them across the whole vocabulary."""
    return rank_counts(
        export_counters(
            read_table(spark, data_dir, "kv_entries"), new_work_path(spark, "counters")
        )
    )


COUNTER_RANKING_SQL = sql.build_statement(
    "SELECT word, cnt, rank() OVER (ORDER BY cnt DESC) AS place FROM counters WHERE cnt IS NOT NULL",
    sql.COUNTERS_CTE,
)


def counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the words that group ``tally`` consumed from ``notes`` to find counters that lost increments."""
    log = read_table(spark, data_dir, "message_log")
    flat_store = read_table(spark, data_dir, "kv_entries")
    return audit_counters(log, flat_store, "tally", "notes")


_CONSUMED = f"""
consumed AS (
    SELECT occurrences.* FROM occurrences JOIN kv_entries ON store_key = 'tally:notes:' || partition_id
    WHERE topic = 'notes' AND msg_offset < {sql.number("store_value")})"""

COUNTER_AUDIT_SQL = sql.build_statement(
    """
    SELECT word, recount, cnt AS stored_cnt,
           CASE WHEN cnt IS NULL THEN 'missing' WHEN cnt < recount THEN 'short' ELSE 'ok' END AS status
    FROM (SELECT word, count(*) AS recount FROM consumed GROUP BY word) LEFT JOIN counters USING (word)""",
    sql.MESSAGES_CTE,
    sql.COUNTERS_CTE,
    _CONSUMED,
)


def counter_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the counters and offsets of group ``tally`` to a timestamp so reprocessing does not double-count."""
    log = read_table(spark, data_dir, "message_log")
    flat_store = read_table(spark, data_dir, "kv_entries")
    return rewind_counters(
        log,
        flat_store,
        "tally",
        "notes",
        REWIND_TO,
        new_work_path(spark, "rewound-store"),
    )


COUNTER_REWIND_SQL = sql.build_statement(
    f"""
    SELECT word, coalesce(c.cnt, 0) AS old_cnt, removed, greatest(coalesce(c.cnt, 0) - removed, 0) AS cnt
    FROM (SELECT word, count(*) AS removed FROM consumed
          JOIN (SELECT partition_id, min(msg_offset) AS first_undone FROM messages
                WHERE topic = 'notes' AND arrived_at >= {sql.instant(REWIND_TO)} GROUP BY ALL) USING (partition_id)
          WHERE msg_offset >= first_undone GROUP BY word)
    LEFT JOIN counters c USING (word)""",
    sql.MESSAGES_CTE,
    sql.COUNTERS_CTE,
    _CONSUMED,
)


def counter_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute counter versions from the log, compact them, and query them as of three retained timestamps."""
    job = VersionedCounters(
        spark, new_work_path(spark, "counter-versions"), SECONDS_PER_MINUTE
    )
    job.run(stream_table(spark, data_dir, "message_log"))
    job.compact(RETAINED_TIMES)
    return job.as_of(RETAINED_TIMES)


COUNTER_VERSIONS_SQL = sql.build_statement(
    f"""
    SELECT make_timestamp(epoch_us(border)) AS as_of, word, count(*) AS cnt
    FROM (SELECT word, arrived_at, unnest([{", ".join(map(sql.instant, RETAINED_TIMES))}]) AS border FROM occurrences)
    WHERE arrived_at < border GROUP BY ALL""",
    sql.MESSAGES_CTE,
)

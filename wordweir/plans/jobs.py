"""End-to-end jobs, each reading a stored log with its own consumer group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir import jobs
from wordweir.functions.keys import KEY_LAYOUT, PATH_LAYOUT, OffsetKeyLayout
from wordweir.maintenance import migrate_log
from wordweir.plans import sql
from wordweir.schemas import PARTITION_COLUMNS
from wordweir.session import alongside, broadcast_if_small, new_work_path
from wordweir.sources.messages import LogSource
from wordweir.sources.tables import read_stores, read_table, get_table_path
from wordweir.streaming.batch_counts import BatchCounts
from wordweir.streaming.job import MessageJob
from wordweir.streaming.receipts import count_ingested_messages
from wordweir.streaming.totals import RunningTotals

SUBSCRIBED_AT = datetime.fromisoformat("2025-03-14 23:55:30+00:00")


def _subscribed_occurrences_sql(group: str) -> str:
    return f"""occurrences
        LEFT JOIN tree_nodes ON store_key = '/consumers/{group}/offsets/chatter/' || partition_id
        WHERE topic = 'chatter'
          AND coalesce(msg_offset >= {sql.number("store_value")}, arrived_at >= {sql.instant(SUBSCRIBED_AT)})"""


def _build_subscription_kwargs(spark: SparkSession, data_dir: str, group: str) -> dict:
    return {
        "source": LogSource(get_table_path(data_dir, "message_log")),
        "group": group,
        "topics": ["chatter"],
        "stored": read_table(spark, data_dir, "tree_nodes"),
        "subscribed_at": SUBSCRIBED_AT,
    }


def _run_batch_count_job(spark: SparkSession, data_dir: str) -> BatchCounts:
    work_dir = new_work_path(spark, "batch-counts")
    return jobs.run_batch_counts(
        spark, output=work_dir, **_build_subscription_kwargs(spark, data_dir, "peek")
    )


def _run_running_count_job(spark: SparkSession, data_dir: str) -> RunningTotals:
    work_dir = new_work_path(spark, "running-counts")
    paths = {"checkpoint": f"{work_dir}/checkpoint", "output": f"{work_dir}/totals"}
    return jobs.run_cumulative_counts(
        spark, **paths, **_build_subscription_kwargs(spark, data_dir, "totals")
    )


def job_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``chatter`` as group ``peek`` and count words per five-second batch."""
    return _run_batch_count_job(spark, data_dir).result()


JOB_BATCH_COUNTS_SQL = sql.build_statement(
    f"SELECT short_batch AS batch_id, word, count(*) AS cnt FROM {_subscribed_occurrences_sql('peek')} GROUP BY ALL",
    sql.MESSAGES_CTE,
)


def job_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``chatter`` as group ``totals`` and maintain a checkpointed running total per word."""
    return _run_running_count_job(spark, data_dir).result()


JOB_RUNNING_COUNTS_SQL = sql.build_statement(
    f"SELECT word, count(*) AS cnt FROM {_subscribed_occurrences_sql('totals')} GROUP BY ALL",
    sql.MESSAGES_CTE,
)


def job_counts_commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both word count jobs and report messages consumed and the committed offset per group and partition."""
    partitions = (
        read_table(spark, data_dir, "message_log")
        .filter(F.col("topic") == "chatter")
        .select(*PARTITION_COLUMNS)
    )

    def get_progress(job: MessageJob) -> DataFrame:
        group = job.offsets.group
        return (
            partitions.distinct()
            .withColumns(
                {
                    "group_id": F.lit(group),
                    "store_key": PATH_LAYOUT.offset_key(F.lit(group)),
                }
            )
            .join(
                count_ingested_messages(job.tables.snapshot()),
                PARTITION_COLUMNS,
                "left",
            )
            .join(
                job.offsets.entries(PATH_LAYOUT.group_prefix(group)),
                "store_key",
                "left",
            )
            .select(
                "group_id",
                "partition_id",
                F.zeroifnull("messages").alias("messages"),
                "store_value",
            )
        )

    with alongside(
        spark, lambda: _run_batch_count_job(spark, data_dir)
    ) as batch_job_future:
        totals_job = _run_running_count_job(spark, data_dir)
    return get_progress(batch_job_future.result()).union(
        get_progress(totals_job.intake)
    )


JOB_COUNTS_COMMIT_OFFSETS_SQL = sql.build_statement(
    f"""
    SELECT group_id, partition_id, count(*) FILTER (is_read) AS messages,
           coalesce((max(msg_offset) FILTER (is_read) + 1)::VARCHAR, any_value(store_value)) AS store_value
    FROM (SELECT *, coalesce(msg_offset >= {sql.number("store_value")},
                             arrived_at >= {sql.instant(SUBSCRIBED_AT)}) AS is_read
          FROM (SELECT *, unnest(['peek', 'totals']) AS group_id FROM messages WHERE topic = 'chatter')
          LEFT JOIN tree_nodes ON store_key = '/consumers/' || group_id || '/offsets/chatter/' || partition_id)
    GROUP BY group_id, partition_id""",
    sql.MESSAGES_CTE,
)


def _relay_chatter(
    spark: SparkSession,
    data_dir: str,
    group: str,
    layout: OffsetKeyLayout,
    store_table: str,
) -> DataFrame:
    """Relay ``chatter`` and return each record joined to its partition's final committed offset."""
    job = jobs.relay(
        spark,
        LogSource(get_table_path(data_dir, "message_log")),
        group=group,
        topics=["chatter"],
        output=new_work_path(spark, "relay"),
        layout=layout,
        stored=read_table(spark, data_dir, store_table),
    )
    return (
        job.records()
        .withColumn("store_key", layout.offset_key(F.lit(group)))
        .join(broadcast_if_small(job.entries(layout.group_prefix(group))), "store_key")
        .select(
            "partition_id",
            "msg_offset",
            "batch_id",
            "msg_value",
            "store_key",
            "store_value",
        )
    )


def _flat_offsets_sql(prefix: str) -> str:
    """Build a subquery for the entries under ``prefix``, removing padding from their partition IDs.

    If a partition has several entries, the one with the shortest key is used.
    """
    return f"""(
        SELECT '{prefix}' || TRY_CAST(substr(kv.store_key, {len(prefix) + 1}) AS INT) AS store_key,
               arg_min(kv.store_value, length(kv.store_key)) AS store_value
        FROM kv_entries kv WHERE starts_with(kv.store_key, '{prefix}') GROUP BY 1)"""


def _relay_sql(store_sql: str, prefix: str) -> str:
    return sql.build_statement(
        f"""
        SELECT partition_id, msg_offset, short_batch AS batch_id, msg_value, '{prefix}' || partition_id AS store_key,
               (max(msg_offset) OVER (PARTITION BY partition_id) + 1)::VARCHAR AS store_value
        FROM messages LEFT JOIN {store_sql} s ON s.store_key = '{prefix}' || partition_id
        WHERE topic = 'chatter' AND coalesce(msg_offset >= {sql.number("s.store_value")}, true)""",
        sql.MESSAGES_CTE,
    )


def job_relay_path_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay ``chatter`` as group ``relay-a``, committing offsets to the hierarchical store."""
    return _relay_chatter(spark, data_dir, "relay-a", PATH_LAYOUT, "tree_nodes")


JOB_RELAY_PATH_OFFSETS_SQL = _relay_sql(
    "tree_nodes", "/consumers/relay-a/offsets/chatter/"
)


def job_relay_key_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay ``chatter`` as group ``relay-b``, committing offsets to the flat store."""
    return _relay_chatter(spark, data_dir, "relay-b", KEY_LAYOUT, "kv_entries")


JOB_RELAY_KEY_OFFSETS_SQL = _relay_sql(
    _flat_offsets_sql("relay-b:chatter:"), "relay-b:chatter:"
)


def job_durable_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``notes`` as group ``tally``, increment the flat store's word counters and return all its entries."""
    return jobs.count_durably(
        spark,
        LogSource(get_table_path(data_dir, "message_log")),
        group="tally",
        topics=["notes"],
        store_location=new_work_path(spark, "durable-counters"),
        stored=read_table(spark, data_dir, "kv_entries"),
    ).entries()


_TALLIED = f"""
unread AS (
    SELECT messages.*
    FROM messages LEFT JOIN {_flat_offsets_sql("tally:notes:")} ON store_key = 'tally:notes:' || partition_id
    WHERE topic = 'notes' AND coalesce(msg_offset >= {sql.number("store_value")}, true)),
tallied AS (
    SELECT 'wordcount:' || word AS store_key, (added + coalesce(cnt, 0))::VARCHAR AS store_value
    FROM (SELECT word, count(*) AS added FROM (SELECT unnest(words) AS word FROM unread) GROUP BY word)
    LEFT JOIN counters USING (word)
    UNION ALL
    SELECT 'tally:notes:' || partition_id, (max(msg_offset) + 1)::VARCHAR FROM unread GROUP BY partition_id)"""

JOB_DURABLE_COUNTERS_SQL = sql.build_statement(
    "SELECT * FROM tallied UNION ALL SELECT * FROM kv_entries ANTI JOIN tallied USING (store_key)",
    sql.MESSAGES_CTE,
    sql.COUNTERS_CTE,
    _TALLIED,
)


def job_move_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log for a cluster where offsets restart at zero, and map each stored offset to its new value."""
    log = read_table(spark, data_dir, "message_log")
    return migrate_log(
        log, *read_stores(spark, data_dir), new_work_path(spark, "moved-log")
    )


JOB_MOVE_LOG_SQL = sql.build_statement(
    """
    SELECT layout, group_id, topic, partition_id, next_offset AS old_offset,
           count(*) FILTER (msg_offset < next_offset) AS new_offset,
           min(msg_offset) FILTER (msg_offset >= next_offset) AS resumes_at
    FROM offsets LEFT JOIN messages USING (topic, partition_id) GROUP BY ALL""",
    sql.MESSAGES_CTE,
    sql.OFFSETS_CTE,
)

"""Recovery scenarios: stop or crash a job partway through a log, restart it, and return its final result."""

from __future__ import annotations

import sys
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.operators.positions import (
    get_end_offsets,
    resume_from,
    filter_before_offsets,
)
from wordweir.plans import sql
from wordweir.schemas import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from wordweir.session import broadcast_if_small, materialize, new_work_path
from wordweir.sinks.tables import Snapshot, Transaction
from wordweir.sources.messages import LogSource, get_reader_name
from wordweir.sources.tables import read_table, get_table_path
from wordweir.streaming.consumers import DurableCounters, Relay
from wordweir.streaming.job import MessageJob
from wordweir.streaming.outputs import RECORDS
from wordweir.streaming.totals import RunningTotals

STOPPED_AT = datetime.fromisoformat("2025-03-15 00:00:00+00:00")
CRASHED_AT = datetime.fromisoformat("2025-03-15 00:00:05+00:00")


def _run_until_crash(
    job: MessageJob, stream: DataFrame, *, reader: str, after_commit: bool
) -> Snapshot:
    """Inject a failure just before or after the job's next commit and return the failed trigger's table snapshot."""
    interrupted_transactions = []

    def inject_crash(transaction: Transaction) -> None:
        interrupted_transactions.append(transaction)
        raise RuntimeError("crash injected by a recovery drill")

    hooks = job.after_commit if after_commit else job.before_commit
    hooks.append(inject_crash)
    try:
        job.run(stream, reader=reader)
    except StreamingQueryException:
        if not interrupted_transactions:
            raise
    finally:
        hooks.remove(inject_crash)
    return (
        interrupted_transactions[0]
        if interrupted_transactions
        else job.tables.snapshot()
    )


def running_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the running count at midnight, read its saved state, and restart it on the rest of the log.

    The log is ingested in two loads. The restarted job uses its checkpoint to skip the first.
    """
    work_dir = new_work_path(spark, "restarted-counts")
    job_paths = (f"{work_dir}/checkpoint", f"{work_dir}/totals")
    source = LogSource(f"{work_dir}/inbox")
    log_df = read_table(spark, data_dir, "message_log")
    is_before_stop = F.col("arrived_at") < F.lit(STOPPED_AT)

    log_df.filter(is_before_stop).write.parquet(source.path)
    initial_job = RunningTotals(spark, *job_paths)
    initial_job.run(source.open(spark))
    saved_totals_df = materialize(
        initial_job.saved_totals().withColumnRenamed("cnt", "cnt_at_stop"),
        "saved-totals",
    )

    log_df.filter(~is_before_stop).write.mode("append").parquet(source.path)
    restarted_job = RunningTotals(spark, *job_paths)
    restarted_job.run(source.open(spark))
    return (
        restarted_job.result()
        .join(saved_totals_df, "word", "left")
        .fillna(0)
        .select("word", "cnt_at_stop", "cnt")
    )


RUNNING_COUNTS_RESTART_SQL = sql.build_statement(
    f"""
    SELECT word, count(*) FILTER (arrived_at < {sql.instant(STOPPED_AT)}) AS cnt_at_stop, count(*) AS cnt
    FROM occurrences GROUP BY word""",
    sql.MESSAGES_CTE,
)


def counters_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all counters from the log, recovering from pre-commit and post-commit crashes and a lost checkpoint."""
    log_df = read_table(spark, data_dir, "message_log")
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    first_eighth_offsets_df = log_df.groupBy(*PARTITION_COLUMNS).agg(
        (min_offset + F.shiftright(max_offset - min_offset, 3) + 1).alias("next_offset")
    )
    # Each run consumes a contiguous offset range of every partition, so nothing below a stored offset is unprocessed.
    source = LogSource(get_table_path(data_dir, "message_log"), in_order=True)
    work_dir = new_work_path(spark, "rebuilt-counters")

    job = DurableCounters(spark, work_dir, "rebuild")
    initial_stream = filter_before_offsets(
        job.offsets.resume(source), broadcast_if_small(first_eighth_offsets_df)
    )
    _run_until_crash(job, initial_stream, reader="lost", after_commit=False)
    _run_until_crash(job, initial_stream, reader="lost", after_commit=True)
    job.run(initial_stream, reader="lost")

    restarted_job = DurableCounters(spark, work_dir, "rebuild")
    restarted_job.consume(source)
    return restarted_job.entries()


COUNTERS_CRASH_RECOVERY_SQL = sql.build_statement(
    """
    SELECT 'wordcount:' || word AS store_key, count(*)::VARCHAR AS store_value FROM occurrences GROUP BY word
    UNION ALL
    SELECT 'rebuild:' || topic || ':' || partition_id, (max(msg_offset) + 1)::VARCHAR
    FROM messages GROUP BY topic, partition_id""",
    sql.MESSAGES_CTE,
)


def relay_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a relay between writing a batch and committing its offsets; report replayed records per partition."""
    log_df = read_table(spark, data_dir, "message_log")
    source = LogSource(get_table_path(data_dir, "message_log"), in_order=True)
    job = Relay(spark, new_work_path(spark, "replayed-relay"), "replay")

    def filter_before_cutoff(cutoff: datetime, stream: DataFrame) -> DataFrame:
        return filter_before_offsets(
            stream,
            broadcast_if_small(
                get_end_offsets(log_df.filter(F.col("arrived_at") < F.lit(cutoff)))
            ),
        )

    job.run(
        filter_before_cutoff(STOPPED_AT, job.offsets.resume(source)), reader="committed"
    )
    single_trigger_stream = job.offsets.resume(
        replace(source, trigger_bytes=sys.maxsize)
    )
    crash_snapshot = _run_until_crash(
        job,
        filter_before_cutoff(CRASHED_AT, single_trigger_stream),
        reader="crashed",
        after_commit=False,
    )
    resume_offsets_df = job.offsets.positions().withColumnRenamed(
        "next_offset", "resumed_from"
    )
    committed_snapshot = job.tables.snapshot()
    job.consume(source)

    replay_counts_df = (
        crash_snapshot.read_since(RECORDS.table, committed_snapshot)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("replayed"))
    )
    return (
        job.records()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("written"))
        .join(resume_offsets_df, PARTITION_COLUMNS, "left")
        .join(replay_counts_df, PARTITION_COLUMNS, "left")
        .join(job.offsets.positions(), PARTITION_COLUMNS, "left")
        .select(
            *PARTITION_COLUMNS,
            "resumed_from",
            F.zeroifnull("replayed").alias("replayed"),
            "written",
            "next_offset",
        )
    )


RELAY_CRASH_REPLAY_SQL = sql.build_statement(
    f"""
    SELECT topic, partition_id, resumed_from,
           count(*) FILTER (msg_offset < crashed_until AND coalesce(msg_offset >= resumed_from, true)) AS replayed,
           count(*) AS written, max(msg_offset) + 1 AS next_offset
    FROM messages
    JOIN (SELECT topic, partition_id,
                 max(msg_offset) FILTER (arrived_at < {sql.instant(STOPPED_AT)}) + 1 AS resumed_from,
                 max(msg_offset) FILTER (arrived_at < {sql.instant(CRASHED_AT)}) + 1 AS crashed_until
          FROM messages GROUP BY ALL) USING (topic, partition_id)
    GROUP BY ALL""",
    sql.MESSAGES_CTE,
)


def job_relay_shared_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a relay's output as a plain Parquet table while it runs, and again after a crash and a restart.

    Returns the second read. ``seen_early`` counts each message's records in the first read, which happens once
    the log up to midnight is committed.
    """
    work_dir = new_work_path(spark, "shared-relay")
    source = LogSource(f"{work_dir}/inbox")
    log_df = read_table(spark, data_dir, "message_log")
    reader = get_reader_name(source, None)
    cutoff_offsets_df = broadcast_if_small(
        get_end_offsets(log_df.filter(F.col("arrived_at") < F.lit(STOPPED_AT)))
    )
    job = Relay(spark, f"{work_dir}/relay", "shared")
    job.tables.files.make_folder(job.output_folder)

    def read_output_parquet() -> DataFrame:
        return spark.read.schema(RECORDS.table.schema).parquet(job.output_folder)

    filter_before_offsets(log_df, cutoff_offsets_df).write.parquet(source.path)
    query = job.start(job.offsets.resume(source), live=True, reader=reader)
    try:
        query.processAllAvailable()
        initial_counts_df = materialize(
            read_output_parquet()
            .groupBy(*MESSAGE_ID_COLUMNS)
            .agg(F.count("*").alias("seen_early")),
            "reading",
        )
    finally:
        query.stop()

    resume_from(log_df, cutoff_offsets_df).write.mode("append").parquet(source.path)
    # The first load is complete in every partition, so the remaining messages are at or past the stored offsets.
    ordered_source = replace(source, in_order=True)
    _run_until_crash(
        job, job.offsets.resume(ordered_source), reader=reader, after_commit=False
    )
    Relay(spark, job.tables.location, "shared").consume(ordered_source)
    recovered_df = read_output_parquet().join(
        initial_counts_df, MESSAGE_ID_COLUMNS, "left"
    )
    return recovered_df.select(
        *MESSAGE_ID_COLUMNS, "msg_value", F.zeroifnull("seen_early").alias("seen_early")
    )


JOB_RELAY_SHARED_OUTPUT_SQL = sql.build_statement(
    f"""
    SELECT topic, partition_id, msg_offset, msg_value,
           coalesce(msg_offset <= max(msg_offset) FILTER (arrived_at < {sql.instant(STOPPED_AT)})
                                  OVER (PARTITION BY topic, partition_id), false)::BIGINT AS seen_early
    FROM messages""",
    sql.MESSAGES_CTE,
)

"""Queries that read, decode and relay messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.clock import to_batch_id
from wordweir.functions.keys import KEY_LAYOUT
from wordweir.jobs import archive, subscribe
from wordweir.operators.counts import with_word_lists
from wordweir.operators.keyed import deduplicate_messages, reduce_by_key
from wordweir.operators.offsets import get_listed_positions
from wordweir.operators.positions import only_listed
from wordweir.plans import sql
from wordweir.session import materialize, new_work_path
from wordweir.sinks.export import export_in_order, make_folder_writer
from wordweir.sources.messages import LogSource, decode, skip_unlisted
from wordweir.sources.tables import read_table, stream_table, get_table_path
from wordweir.streaming.job import SHORT_INTERVAL
from wordweir.streaming.latest import LatestValues
from wordweir.streaming.outputs import (
    ARCHIVE,
    BATCH_LOAD,
    KEYED_RECORDS,
    RANGES,
    RECORDS,
    TOPIC_COUNTS,
    FanOut,
    build_batch_ledger,
    drain_to_output,
)
from wordweir.streaming.totals import RunningTotals

JOINED_AT = datetime.fromisoformat("2025-03-14 23:55:30+00:00")


def source_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``notes``, ``alerts`` and ``lookups`` from their earliest offsets, with one directory per topic."""
    source = LogSource(get_table_path(data_dir, "message_log"))
    return archive(
        spark,
        source,
        topics=["notes", "alerts", "lookups"],
        output=new_work_path(spark, "archive"),
    )


SOURCE_FROM_EARLIEST_SQL = sql.build_statement(
    """
    SELECT topic, partition_id, msg_offset, msg_key, msg_value, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM messages WHERE topic IN ('notes', 'alerts', 'lookups')""",
    sql.MESSAGES_CTE,
)


def source_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``chatter`` and ``notes`` as a new group with no committed offsets, starting at its subscription time."""
    job = FanOut(spark, new_work_path(spark, "archive"), [ARCHIVE])
    source = LogSource(get_table_path(data_dir, "message_log"))
    job.run(subscribe(job, source, "newcomer", ["chatter", "notes"], None, JOINED_AT))
    return job.read(ARCHIVE)


SOURCE_FROM_LATEST_SQL = sql.build_statement(
    f"""
    SELECT topic, partition_id, msg_offset, msg_key, msg_value, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM messages m WHERE topic IN ('chatter', 'notes') AND m.arrived_at >= {sql.instant(JOINED_AT)}""",
    sql.MESSAGES_CTE,
)


def source_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the partitions listed for group ``auditor`` in the flat store, starting at their stored offsets."""
    start_offsets = get_listed_positions(
        read_table(spark, data_dir, "kv_entries"), KEY_LAYOUT, "auditor"
    )
    stream = only_listed(
        skip_unlisted(stream_table(spark, data_dir, "message_log"), start_offsets),
        start_offsets,
    )
    return drain_to_output(
        stream, KEYED_RECORDS, new_work_path(spark, "listed-partitions")
    )


SOURCE_FROM_OFFSETS_SQL = sql.build_statement(
    f"""
    SELECT topic, partition_id, msg_offset, msg_key, msg_value
    FROM messages JOIN kv_entries ON store_key = 'auditor:' || topic || ':' || partition_id
    WHERE msg_offset >= {sql.number("store_value")}""",
    sql.MESSAGES_CTE,
)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages as UTF-8 and flag those where invalid bytes were replaced."""
    return decode(
        deduplicate_messages(
            read_table(spark, data_dir, "raw_messages"), "key_bytes", "value_bytes"
        )
    )


def raw_stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw message stream and maintain checkpointed running totals per topic and word."""
    work_dir = new_work_path(spark, "raw-counts")
    job = RunningTotals(
        spark, f"{work_dir}/checkpoint", f"{work_dir}/totals", per_topic=True
    )
    job.run(decode(stream_table(spark, data_dir, "raw_messages")))
    return job.result()


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's word list and word count."""
    return with_word_lists(
        deduplicate_messages(read_table(spark, data_dir, "message_log"), "msg_value")
    )


TOKENIZE_MESSAGES_SQL = sql.build_statement(
    "SELECT topic, partition_id, msg_offset, words, coalesce(len(words), 0) AS word_total FROM messages",
    sql.MESSAGES_CTE,
)


def micro_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message and word counts per topic and five-second batch.

    Empty batches produce no row but are counted in ``skipped_before``.
    """
    batch_load = drain_to_output(
        stream_table(spark, data_dir, "message_log"),
        BATCH_LOAD,
        new_work_path(spark, "ledger"),
        SHORT_INTERVAL,
    )
    return build_batch_ledger(batch_load, SHORT_INTERVAL)


MICRO_BATCH_LEDGER_SQL = sql.build_statement(
    f"""
    SELECT topic, short_batch AS batch_id, {sql.to_utc_timestamp("short_batch * 5")} AS batch_start, count(*) AS messages,
           coalesce(sum(len(words)), 0)::BIGINT AS words,
           coalesce(short_batch - lag(short_batch) OVER (PARTITION BY topic ORDER BY short_batch) - 1, 0)
               AS skipped_before
    FROM messages GROUP BY topic, short_batch""",
    sql.MESSAGES_CTE,
)


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range consumed per partition and five-second batch."""
    return drain_to_output(
        stream_table(spark, data_dir, "message_log"),
        RANGES,
        new_work_path(spark, "ranges"),
    )


OFFSET_RANGES_SQL = sql.build_statement(
    """
    SELECT short_batch AS batch_id, topic, partition_id, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset, count(*) AS messages
    FROM messages GROUP BY ALL""",
    sql.MESSAGES_CTE,
)


def batch_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to record, count and offset range outputs, and summarize each per batch and topic."""
    job = FanOut(
        spark, new_work_path(spark, "fan-out"), [RECORDS, TOPIC_COUNTS, RANGES]
    )
    job.run(stream_table(spark, data_dir, "message_log"))
    keys = ["batch_id", "topic"]
    records = job.read(RECORDS).select(*keys, F.lit(1).alias("record_rows"))
    counts = job.read(TOPIC_COUNTS).select(
        *keys, F.lit(1).alias("count_rows"), F.col("cnt").alias("words")
    )
    ranges = job.read(RANGES).select(*keys, F.lit(1).alias("range_rows"))
    combined = records.unionByName(counts, allowMissingColumns=True).unionByName(
        ranges, allowMissingColumns=True
    )
    return reduce_by_key(
        combined.fillna(0),
        keys,
        record_rows=F.sum,
        count_rows=F.sum,
        range_rows=F.sum,
        words=F.sum,
    )


BATCH_FAN_OUT_SQL = sql.build_statement(
    """
    SELECT short_batch AS batch_id, topic, record_rows, coalesce(count_rows, 0) AS count_rows, range_rows,
           coalesce(words, 0) AS words
    FROM (SELECT short_batch, topic, count(*) AS record_rows, count(DISTINCT partition_id) AS range_rows
          FROM messages GROUP BY ALL)
    LEFT JOIN (SELECT short_batch, topic, count(DISTINCT word) AS count_rows, count(*) AS words
               FROM occurrences GROUP BY ALL) USING (short_batch, topic)""",
    sql.MESSAGES_CTE,
)


def ordered_partition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages to files in offset order per batch and partition, and return the export manifest."""
    log = read_table(spark, data_dir, "message_log")
    messages = deduplicate_messages(
        log, "msg_value", to_batch_id("arrived_at", SHORT_INTERVAL).alias("batch_id")
    )
    manifest = export_in_order(
        messages, make_folder_writer(spark, new_work_path(spark, "exports"))
    )
    return materialize(manifest, "export-receipts")


ORDERED_PARTITION_EXPORT_SQL = sql.build_statement(
    """
    SELECT * EXCLUDE (content), strlen(content) AS byte_count, sha256(content) AS digest
    FROM (SELECT short_batch AS batch_id, topic, partition_id, count(*) AS messages,
                 min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
                 string_agg(coalesce(msg_value, 'null') || chr(10), '' ORDER BY msg_offset) AS content
          FROM messages GROUP BY ALL)""",
    sql.MESSAGES_CTE,
)


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log into a table of the latest value per key, treating null values as tombstones."""
    job = LatestValues(spark, new_work_path(spark, "latest-values"))
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


LATEST_VALUE_PER_KEY_SQL = sql.build_statement(
    """
    SELECT topic, msg_key, msg_value, partition_id, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM (SELECT * FROM messages WHERE msg_key IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY topic, msg_key ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1)
    WHERE msg_value IS NOT NULL""",
    sql.MESSAGES_CTE,
)

"""Word count queries at table, message, batch and window level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordweir.maintenance import backfill_counts
from wordweir.operators.counts import (
    count_words,
    count_words_per_message,
    find_trending_words,
    top_words,
    compute_word_stats,
)
from wordweir.operators.keyed import deduplicate_messages
from wordweir.plans import sql
from wordweir.session import repartition_small_scan, new_work_path
from wordweir.sources.tables import read_table, stream_table
from wordweir.streaming.batch_counts import SlidingCounts
from wordweir.streaming.outputs import (
    PARTITION_COUNTS,
    TOPIC_COUNTS,
    FanOut,
    drain_to_output,
    build_event_time_outputs,
)
from wordweir.streaming.retries import RetryFreeCounts

LATE_AFTER_SECONDS = 120
RETRY_GAP_SECONDS = 30


def word_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of per-topic word counts from the full message log."""
    return backfill_counts(
        read_table(spark, data_dir, "message_log"), new_work_path(spark, "backfill")
    )


WORD_COUNT_BACKFILL_SQL = sql.build_statement(
    "SELECT topic, word, count(*) AS cnt FROM occurrences GROUP BY ALL",
    sql.MESSAGES_CTE,
)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the documents table, using the same tokenization as for messages."""
    return count_words(
        repartition_small_scan(read_table(spark, data_dir, "documents").select("text")),
        value="text",
    )


DOCUMENT_WORD_COUNT_SQL = f"""
    SELECT word, count(*) AS cnt FROM (SELECT unnest({sql.split_words("text")}) AS word FROM documents) GROUP BY word"""


def word_count_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per message."""
    return count_words_per_message(
        deduplicate_messages(read_table(spark, data_dir, "message_log"), "msg_value")
    )


WORD_COUNT_PER_MESSAGE_SQL = sql.build_statement(
    "SELECT topic, partition_id, msg_offset, word, count(*) AS cnt FROM occurrences GROUP BY ALL",
    sql.MESSAGES_CTE,
)


def word_count_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per partition and five-second batch. These counts are the increments for durable counters."""
    return drain_to_output(
        stream_table(spark, data_dir, "message_log"),
        PARTITION_COUNTS,
        new_work_path(spark, "partition-counts"),
    )


WORD_COUNT_PER_PARTITION_SQL = sql.build_statement(
    "SELECT short_batch AS batch_id, topic, partition_id, word, count(*) AS cnt FROM occurrences GROUP BY ALL",
    sql.MESSAGES_CTE,
)


def batch_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per topic and five-second batch."""
    counts = drain_to_output(
        stream_table(spark, data_dir, "message_log"),
        TOPIC_COUNTS,
        new_work_path(spark, "topic-counts"),
    )
    return top_words(counts, ["topic", "batch_id"])


BATCH_TOP_WORDS_SQL = sql.build_statement(
    """
    SELECT topic, batch_id, (row_number() OVER (PARTITION BY topic, batch_id ORDER BY cnt DESC, word))::INT AS place,
           word, cnt
    FROM (SELECT topic, short_batch AS batch_id, word, count(*) AS cnt FROM occurrences GROUP BY ALL)
    QUALIFY place <= 10""",
    sql.MESSAGES_CTE,
)


def reduce_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's occurrence count, message count, and first-seen and last-seen timestamps."""
    return compute_word_stats(
        deduplicate_messages(
            read_table(spark, data_dir, "message_log"), "msg_value", "arrived_at"
        )
    )


REDUCE_WORD_STATS_SQL = sql.build_statement(
    """
    SELECT word, count(*) AS cnt, count(DISTINCT (topic, partition_id, msg_offset)) AS messages,
           make_timestamp(epoch_us(min(arrived_at))) AS first_seen,
           make_timestamp(epoch_us(max(arrived_at))) AS last_seen
    FROM occurrences GROUP BY word""",
    sql.MESSAGES_CTE,
)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per topic and minute by count increase over the previous minute."""
    return find_trending_words(
        deduplicate_messages(
            read_table(spark, data_dir, "message_log"), "msg_value", "arrived_at"
        )
    )


TRENDING_WORDS_SQL = sql.build_statement(
    f"""
    counts AS (SELECT topic, minute_no, word, count(*) AS cnt FROM occurrences GROUP BY ALL),
    compared AS (
        SELECT c.*, coalesce(p.cnt, 0) AS previous_cnt FROM counts c
        LEFT JOIN counts p ON p.topic = c.topic AND p.word = c.word AND p.minute_no = c.minute_no - 1)
    SELECT topic, {sql.to_utc_timestamp("minute_no * 60")} AS minute_start,
           (row_number() OVER (PARTITION BY topic, minute_no ORDER BY cnt - previous_cnt DESC, word))::INT AS place,
           word, cnt, previous_cnt
    FROM compared WHERE cnt > previous_cnt QUALIFY place <= 10""",
    sql.MESSAGES_CTE,
)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per topic over 30-second windows that slide every 10 seconds."""
    job = SlidingCounts(spark, new_work_path(spark, "windows"), length=30, step=10)
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


SLIDING_WINDOW_COUNTS_SQL = sql.build_statement(
    f"""
    SELECT topic, {sql.to_utc_timestamp("first_batch * 10")} AS window_start, word, count(*) AS cnt
    FROM (SELECT topic, word, unnest([long_batch - 2, long_batch - 1, long_batch]) AS first_batch FROM occurrences)
    GROUP BY ALL""",
    sql.MESSAGES_CTE,
)


def event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time minute, separating messages that arrive two or more minutes after it starts."""
    counts_output, late_output = build_event_time_outputs(LATE_AFTER_SECONDS)
    job = FanOut(
        spark, new_work_path(spark, "sent-time-counts"), [counts_output, late_output]
    )
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.read(counts_output)


EVENT_TIME_COUNTS_SQL = sql.build_statement(
    f"""
    SELECT topic, {sql.to_utc_timestamp("sent_minute * 60")} AS minute_start, word,
           count(*) FILTER (NOT late) AS cnt, count(*) FILTER (late) AS late_cnt
    FROM (SELECT topic, word, floor(epoch_us(coalesce(sent_at, arrived_at)) / 6e7)::BIGINT AS sent_minute,
                 epoch_us(arrived_at) >= (sent_minute * 60 + {LATE_AFTER_SECONDS}) * 1000000 AS late
          FROM occurrences)
    GROUP BY ALL""",
    sql.MESSAGES_CTE,
)


def retry_free_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per topic, with a separate count for producer retries (duplicates with new offsets)."""
    job = RetryFreeCounts(
        spark, new_work_path(spark, "retry-free-counts"), RETRY_GAP_SECONDS
    )
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


RETRY_FREE_COUNTS_SQL = sql.build_statement(
    f"""
    judged AS (
        SELECT topic, words,
               sent_at IS NOT NULL AND coalesce(
                   epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER send <= {RETRY_GAP_SECONDS} * 1000000,
                   false) AS retry
        FROM messages
        WINDOW send AS (PARTITION BY topic, msg_key, msg_value, sent_at ORDER BY arrived_at, partition_id, msg_offset))
    SELECT topic, word, count(*) FILTER (NOT retry) AS cnt, count(*) FILTER (retry) AS retry_cnt
    FROM (SELECT topic, retry, unnest(words) AS word FROM judged) GROUP BY ALL""",
    sql.MESSAGES_CTE,
)

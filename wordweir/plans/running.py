"""Running totals and other stateful aggregations across batches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.text import word_total
from wordweir.operators.keyed import deduplicate_messages
from wordweir.operators.vocabulary import compute_vocabulary_curve
from wordweir.plans import sql
from wordweir.session import new_work_path
from wordweir.sources.tables import read_table, stream_table
from wordweir.streaming.expiry import ExpiringTotals
from wordweir.streaming.job import LONG_INTERVAL
from wordweir.streaming.keyed_state import KeyedState, PythonState, UpdateRule
from wordweir.streaming.outputs import BATCH_LOAD
from wordweir.streaming.totals import (
    ALERTS,
    LEADERBOARDS,
    SNAPSHOTS,
    Report,
    RunningTotals,
)

IDLE_BATCHES = 6
RATE_MEMORY = 0.8

_CHANGES = """
changes AS (
    SELECT topic, long_batch AS batch_id, word, count(*) AS added,
           (sum(count(*)) OVER (PARTITION BY topic, word ORDER BY long_batch))::BIGINT AS cnt
    FROM occurrences GROUP BY topic, long_batch, word)"""

_SNAPSHOTS = """
snapshots AS (
    SELECT b.topic, b.long_batch AS batch_id, word, max(cnt) AS cnt
    FROM (SELECT DISTINCT topic, long_batch FROM messages) b
    JOIN changes c ON c.topic = b.topic AND c.batch_id <= b.long_batch
    GROUP BY ALL)"""


def _run_topic_totals_job(messages: DataFrame, *reports: Report) -> RunningTotals:
    work_dir = new_work_path(messages.sparkSession, "topic-totals")
    job = RunningTotals(
        messages.sparkSession,
        f"{work_dir}/checkpoint",
        work_dir,
        per_topic=True,
        reports=reports,
    )
    job.run(messages)
    return job


def running_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the totals per topic and word updated by each ten-second batch."""
    return _run_topic_totals_job(stream_table(spark, data_dir, "message_log")).changes()


RUNNING_COUNT_CHANGES_SQL = sql.build_statement(
    "SELECT topic, batch_id, word, added, nullif(cnt - added, 0) AS old_cnt, cnt FROM changes",
    sql.MESSAGES_CTE,
    _CHANGES,
)


def running_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all running totals for the ``chatter`` topic after every ten-second batch, including unchanged ones."""
    chatter_stream = stream_table(spark, data_dir, "message_log").where(
        F.col("topic") == "chatter"
    )
    return (
        _run_topic_totals_job(chatter_stream, SNAPSHOTS).read(SNAPSHOTS).drop("topic")
    )


RUNNING_COUNT_SNAPSHOTS_SQL = sql.build_statement(
    "SELECT batch_id, word, cnt FROM snapshots WHERE topic = 'chatter'",
    sql.MESSAGES_CTE,
    _CHANGES,
    _SNAPSHOTS,
)


def running_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top ten words by running total after every ten-second batch."""
    return _run_topic_totals_job(
        stream_table(spark, data_dir, "message_log"), LEADERBOARDS
    ).read(LEADERBOARDS)


RUNNING_TOP_WORDS_SQL = sql.build_statement(
    """
    SELECT topic, batch_id, (row_number() OVER (PARTITION BY topic, batch_id ORDER BY cnt DESC, word))::INT AS place,
           word, cnt
    FROM snapshots QUALIFY place <= 10""",
    sql.MESSAGES_CTE,
    _CHANGES,
    _SNAPSHOTS,
)


def count_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each power of ten that a word's running total in a topic reaches."""
    return (
        _run_topic_totals_job(stream_table(spark, data_dir, "message_log"), ALERTS)
        .read(ALERTS)
        .drop("correction")
    )


COUNT_THRESHOLD_ALERTS_SQL = sql.build_statement(
    """
    SELECT topic, word, ('1' || repeat('0', zeros))::BIGINT AS threshold, min(batch_id) AS batch_id, min(cnt) AS cnt
    FROM (SELECT *, unnest(range(1, length(cnt::VARCHAR))) AS zeros FROM changes)
    GROUP BY ALL""",
    sql.MESSAGES_CTE,
    _CHANGES,
)


def running_counts_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals across all topics, expiring each word's total after a minute of inactivity."""
    job = ExpiringTotals(spark, new_work_path(spark, "expiring-counts"), IDLE_BATCHES)
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


RUNNING_COUNTS_WITH_EXPIRY_SQL = sql.build_statement(
    f"""
    counts AS (
        SELECT word, long_batch, count(*) AS cnt,
               coalesce(long_batch - lag(long_batch) OVER (PARTITION BY word ORDER BY long_batch) > {IDLE_BATCHES},
                        true) AS anew
        FROM occurrences GROUP BY word, long_batch)
    SELECT word, min(long_batch) AS first_batch_id, max(long_batch) AS last_batch_id, sum(cnt)::BIGINT AS cnt,
           max(long_batch) + {IDLE_BATCHES} <= (SELECT max(long_batch) FROM messages) AS retired
    FROM (SELECT *, sum(anew::INT) OVER (PARTITION BY word ORDER BY long_batch) AS spell FROM counts)
    GROUP BY word, spell""",
    sql.MESSAGES_CTE,
)


def _update_total_and_peak(
    _key: Column, batch_id: Column, values: Column, old: Column
) -> Column:
    batch_sum = F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + value
    )
    is_peak = F.coalesce(batch_sum > old["peak"], F.lit(True))
    return F.struct(
        F.zeroifnull(old["total"]) + batch_sum,
        F.when(is_peak, batch_sum).otherwise(old["peak"]),
        F.when(is_peak, batch_id).otherwise(old["peak_batch_id"]),
    )


WORDS_PER_SENDER = UpdateRule(
    value=word_total,
    value_type="BIGINT",
    combiner=F.sum,
    update=_update_total_and_peak,
    state_schema="total BIGINT, peak BIGINT, peak_batch_id BIGINT",
)


def custom_state_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's total word count and peak ten-second batch, using a custom state update rule."""
    job = KeyedState(spark, new_work_path(spark, "keyed-state"), WORDS_PER_SENDER)
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


CUSTOM_STATE_BY_KEY_SQL = sql.build_statement(
    """
    SELECT msg_key, sum(n)::BIGINT AS total, max(n) AS peak,
           first(long_batch ORDER BY n DESC, long_batch) AS peak_batch_id
    FROM (SELECT msg_key, long_batch, coalesce(sum(len(words)), 0)::BIGINT AS n
          FROM messages WHERE msg_key IS NOT NULL GROUP BY ALL)
    GROUP BY msg_key""",
    sql.MESSAGES_CTE,
)


def _update_smoothed_rate(
    _topic: tuple, batches: pd.DataFrame, old: tuple | None
) -> tuple:
    # Weight each batch by its age, so that late or split delivery does not change its weight.
    message_count, prev_batch_id, rate = old or (0, batches.batch_id.min(), 0.0)
    latest_batch_id = max(prev_batch_id, batches.batch_id.max())
    rate_increment = (1 - RATE_MEMORY) * (
        batches.messages * RATE_MEMORY ** (latest_batch_id - batches.batch_id)
    ).sum()
    decayed_rate = rate * RATE_MEMORY ** (latest_batch_id - prev_batch_id)
    return (
        int(message_count + batches.messages.sum()),
        int(latest_batch_id),
        float(decayed_rate + rate_increment),
    )


def smoothed_topic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's exponentially smoothed messages per ten-second batch, using a Python state update rule."""
    work_dir = new_work_path(spark, "topic-rates")
    job = PythonState(
        spark,
        f"{work_dir}/checkpoint",
        f"{work_dir}/rates",
        BATCH_LOAD,
        key_schema="topic STRING",
        state_schema="messages BIGINT, last_batch_id BIGINT, rate DOUBLE",
        rule=_update_smoothed_rate,
    )
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


SMOOTHED_TOPIC_RATES_SQL = sql.build_statement(
    f"""
    SELECT topic, count(*) AS messages, newest AS last_batch_id,
           sum((1 - {RATE_MEMORY}) * pow({RATE_MEMORY}, newest - long_batch)) AS rate
    FROM (SELECT topic, long_batch, max(long_batch) OVER (PARTITION BY topic) AS newest FROM messages)
    GROUP BY topic, newest""",
    sql.MESSAGES_CTE,
)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct words and new words per topic and ten-second batch."""
    messages_df = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "msg_value", "arrived_at"
    )
    return compute_vocabulary_curve(messages_df, LONG_INTERVAL).drop("words")


VOCABULARY_CURVE = """
curve AS (
    SELECT topic, long_batch AS batch_id, count(*) AS touched, count(*) FILTER (is_new) AS new_words,
           (sum(count(*) FILTER (is_new)) OVER so_far)::BIGINT AS vocabulary,
           (sum(sum(cnt)) OVER so_far)::BIGINT AS words
    FROM (SELECT topic, long_batch, count(*) AS cnt,
                 long_batch = min(long_batch) OVER (PARTITION BY topic, word) AS is_new
          FROM occurrences GROUP BY topic, long_batch, word)
    GROUP BY topic, long_batch
    WINDOW so_far AS (PARTITION BY topic ORDER BY long_batch))"""

VOCABULARY_GROWTH_SQL = sql.build_statement(
    "SELECT * EXCLUDE (words) FROM curve", sql.MESSAGES_CTE, VOCABULARY_CURVE
)

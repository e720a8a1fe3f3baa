"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordweir.functions.keys import extract_counter_word, is_counter_key
from wordweir.operators import sketches
from wordweir.operators.keyed import deduplicate_messages
from wordweir.session import repartition_small_scan, new_work_path
from wordweir.sinks.tables import Table, TableSet
from wordweir.sources.tables import read_table, stream_table
from wordweir.streaming.heavy_hitters import HeavyHitters

VOCABULARY_SKETCHES = Table(
    "vocabulary_sketches", "topic STRING, minute_start TIMESTAMP, sketch BINARY"
)
FREQUENCY_CELLS = Table("frequency_cells", "cell BIGINT, cnt BIGINT")
FREQUENCY_SKETCH = sketches.CountMinSketch(error=1 / 10_000, risk=0.003)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's per-minute and cumulative distinct word counts from stored per-minute sketches."""
    log = repartition_small_scan(
        read_table(spark, data_dir, "message_log").select(
            "topic", "arrived_at", "msg_value"
        )
    )
    tables = TableSet(spark, new_work_path(spark, "vocabulary-sketches"))
    tables.publish({VOCABULARY_SKETCHES: sketches.vocabulary_sketches(log)})
    return sketches.estimate_vocabulary_size(tables.read(VOCABULARY_SKETCHES))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the stream, using fixed-size state."""
    job = HeavyHitters(spark, new_work_path(spark, "heavy-hitters"), one_in=1000)
    job.run(stream_table(spark, data_dir, "message_log"))
    return job.result()


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each word with a counter occurs in the log, using a stored count-min sketch."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "msg_value"
    )
    tables = TableSet(spark, new_work_path(spark, "frequency-sketch"))
    tables.publish({FREQUENCY_CELLS: FREQUENCY_SKETCH.build(messages)})
    counters = read_table(spark, data_dir, "kv_entries").filter(
        is_counter_key("store_key")
    )
    words = counters.select(extract_counter_word("store_key").alias("word"))
    return FREQUENCY_SKETCH.estimate(tables.read(FREQUENCY_CELLS), words)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 send-to-arrival latency per topic."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "arrived_at", "sent_at"
    )
    return sketches.estimate_delay_quantiles(messages, (50, 90, 99))

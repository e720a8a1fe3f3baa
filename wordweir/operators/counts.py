"""Word count aggregations. Input messages must be deduplicated (one row per message)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions import ColumnOrName
from wordweir.functions.clock import SECONDS_PER_MINUTE, to_batch_id, batch_start
from wordweir.functions.text import split_words
from wordweir.operators.keyed import reduce_by_key, top_n_by_key
from wordweir.schemas import MESSAGE_ID_COLUMNS

DEFAULT_TOP_N = 10


def with_word_lists(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` with a ``words`` array and its size, ``word_total``."""
    tokenized = messages.withColumn("words", split_words("msg_value")).drop("msg_value")
    return tokenized.withColumn(
        "word_total", F.zeroifnull(F.array_size("words")).cast("long")
    )


def explode_words(
    messages: DataFrame, *columns: ColumnOrName, value: str = "msg_value"
) -> DataFrame:
    """Explode messages into one row per ``word`` occurrence, retaining ``columns``."""
    return messages.select(*columns, F.explode(split_words(value)).alias("word"))


def count_words(messages: DataFrame, *keys: str, value: str = "msg_value") -> DataFrame:
    """Count the occurrences of each word as ``cnt``, grouped by ``keys``."""
    return (
        explode_words(messages, *keys, value=value)
        .groupBy(*keys, "word")
        .agg(F.count("*").alias("cnt"))
    )


def count_words_per_message(messages: DataFrame) -> DataFrame:
    """Count the occurrences of each word within each message as ``cnt``.

    A groupBy would barely reduce the row count, so each word array is sorted and run-length encoded instead.
    """
    words = F.col("words")
    boundaries = F.col("borders")
    indexes = F.sequence(F.lit(0), F.array_size(words))
    boundary_indexes = F.filter(
        indexes, lambda index: ~F.get(words, index - 1).eqNullSafe(F.get(words, index))
    )
    runs = (
        messages.select(
            *MESSAGE_ID_COLUMNS, F.sort_array(split_words("msg_value")).alias("words")
        )
        .withColumn("borders", boundary_indexes)
        .select(
            "*",
            F.posexplode(F.slice(boundaries, 2, F.array_size(boundaries))).alias(
                "run", "end"
            ),
        )
    )
    run_length = (F.col("end") - boundaries[F.col("run")]).cast("long")
    return runs.select(
        *MESSAGE_ID_COLUMNS,
        words[F.col("end") - 1].alias("word"),
        run_length.alias("cnt"),
    )


def top_words(
    counts: DataFrame, keys: Sequence[str], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` most frequent words per key, breaking ties by word in ascending order."""
    return top_n_by_key(counts, keys, [F.desc("cnt"), "word"], n).select(
        *keys, "place", "word", "cnt"
    )


def compute_word_stats(messages: DataFrame) -> DataFrame:
    """Compute each word's occurrence count, message count, and first and last seen timestamps."""
    # Explode all words followed by the distinct words in one pass: the first part counts occurrences and
    # the second counts messages. This avoids grouping by message and word, which would barely reduce the row count.
    tokenized = messages.select(
        "arrived_at", split_words("msg_value").alias("words")
    ).withColumn("total", F.size("words"))
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = F.col("position") < F.col("total")
    partial_stats = tokenized.select("arrived_at", "total", exploded_words).select(
        "word",
        is_occurrence.cast("long").alias("cnt"),
        (~is_occurrence).cast("long").alias("messages"),
        F.col("arrived_at").alias("first_seen"),
        F.col("arrived_at").alias("last_seen"),
    )
    return reduce_by_key(
        partial_stats,
        ["word"],
        cnt=F.sum,
        messages=F.sum,
        first_seen=F.min,
        last_seen=F.max,
    )


def find_trending_words(messages: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` words per topic and minute with the largest count increase over the previous minute."""
    counts = count_words(
        messages.withColumn("minute", to_batch_id("arrived_at", SECONDS_PER_MINUTE)),
        "topic",
        "minute",
    )
    word_window = Window.partitionBy("word", "topic").orderBy("minute")
    is_consecutive = F.lag("minute").over(word_window) == F.col("minute") - 1
    with_previous = counts.withColumn(
        "previous_cnt",
        F.when(is_consecutive, F.lag("cnt").over(word_window)).otherwise(0),
    )
    delta = F.col("cnt") - F.col("previous_cnt")
    return top_n_by_key(
        with_previous.filter(delta > 0), ["topic", "minute"], [delta.desc(), "word"], n
    ).select(
        "topic",
        batch_start("minute", SECONDS_PER_MINUTE).alias("minute_start"),
        "place",
        "word",
        "cnt",
        "previous_cnt",
    )


def compute_sliding_window_counts(
    batch_counts: DataFrame, interval: int, length: int, step: int
) -> DataFrame:
    """Roll up counts per topic, batch and word into ``length``-second windows that slide every ``step`` seconds.

    Words are pre-aggregated per batch, so only the batch counts are replicated across overlapping windows.
    """
    if length % interval or step % interval:
        raise ValueError(
            f"window length and step must be multiples of the batch interval, {interval} s"
        )
    window = F.window(
        batch_start("batch_id", interval), f"{length} seconds", f"{step} seconds"
    )
    windowed = batch_counts.select(
        "topic", window["start"].alias("window_start"), "word", "cnt"
    )
    return reduce_by_key(windowed, ["topic", "window_start", "word"], cnt=F.sum)

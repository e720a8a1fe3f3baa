"""Bounded-size sketches for approximate queries over a log without storing its words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions.clock import minute_start
from wordweir.operators.counts import count_words, explode_words
from wordweir.operators.keyed import reduce_by_key

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# KLL accuracy: rank error is below 0.07% with 99% confidence, and ranks are exact up to this many values.
KLL_SIZE = 4096


def vocabulary_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the words per topic and minute. Duplicate messages have no effect."""
    # Spark uses sort-based aggregation when there are many sketches. Sorting the messages up front is cheaper.
    sorted_messages = log.withColumn(
        "minute_start", minute_start("arrived_at")
    ).sortWithinPartitions("topic", "minute_start")
    # Hash the words first, because the sketch ignores empty strings.
    hashes = explode_words(sorted_messages, "topic", "minute_start").withColumn(
        "word", F.xxhash64("word")
    )
    return hashes.groupBy("topic", "minute_start").agg(
        F.hll_sketch_agg("word", HLL_BITS).alias("sketch")
    )


def estimate_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's per-minute and cumulative distinct word counts from its sketches."""
    cumulative_window = (
        Window.partitionBy("topic")
        .orderBy("minute_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "topic",
        "minute_start",
        F.hll_sketch_estimate("sketch").alias("minute_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "words_so_far"
        ),
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A Count-Min sketch (Cormode and Muthukrishnan, 2005) stored as a table of at most ``depth * width`` cells.

    Counts are never underestimated. The probability of overestimating by more than ``error`` times the total
    word count is at most ``risk``. Sketches of separate logs can be merged by summing their cells.
    """

    error: float
    risk: float

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1 / self.risk))

    def build(self, messages: DataFrame) -> DataFrame:
        """Build the sketch, with one (``cell``, ``cnt``) row per nonempty cell."""
        cells = count_words(messages).select(
            F.explode(self._cells()).alias("cell"), "cnt"
        )
        return reduce_by_key(cells, ["cell"], cnt=F.sum)

    def estimate(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Estimate the count of each distinct ``word`` as the minimum over its cells."""
        lookups = words.select("word", F.explode(self._cells()).alias("cell")).join(
            sketch, "cell", "left"
        )
        return lookups.groupBy("word").agg(F.min(F.zeroifnull("cnt")).alias("estimate"))

    def _cells(self) -> Column:
        buckets = (
            F.pmod(F.xxhash64(F.lit(row), "word"), self.width)
            for row in range(self.depth)
        )
        return F.array(
            *(row * self.width + bucket for row, bucket in enumerate(buckets))
        )


def estimate_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each topic's send-to-arrival delay percentiles, in microseconds, using a KLL sketch.

    The sketch stores integers, so each result is an observed delay even with centuries of clock skew.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    sketches = (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.kll_sketch_agg_bigint(delay, KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = F.array(
        *(
            F.struct(
                F.lit(percentile).alias("percent"),
                F.col("messages"),
                F.kll_sketch_get_quantile_bigint(
                    "sketch", F.lit(percentile / 100)
                ).alias("delay_micros"),
            )
            for percentile in percentiles
        )
    )
    return sketches.select("topic", F.inline(quantiles))

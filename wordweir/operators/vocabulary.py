"""Measure and forecast vocabulary growth per topic, which drives the state size of counts that never expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.functions.clock import to_batch_id
from wordweir.operators.counts import count_words

MIN_POINTS = 3


def compute_vocabulary_curve(messages: DataFrame, interval: int) -> DataFrame:
    """Return the distinct words (``touched``), first-seen words (``new_words``), and cumulative ``vocabulary``
    size and occurrences (``words``), as counts for each topic and batch that contains words.
    """
    counts = count_words(
        messages.withColumn("batch_id", to_batch_id("arrived_at", interval)),
        "topic",
        "batch_id",
    )
    first_batch = F.min("batch_id").over(Window.partitionBy("word", "topic"))
    batch_stats = (
        counts.withColumn("is_new", F.col("batch_id") == first_batch)
        .groupBy("topic", "batch_id")
        .agg(
            F.count("*").alias("touched"),
            F.count_if("is_new").alias("new_words"),
            F.sum("cnt").alias("words"),
        )
    )
    cumulative_window = Window.partitionBy("topic").orderBy("batch_id")
    return batch_stats.withColumns(
        {
            "vocabulary": F.sum("new_words").over(cumulative_window),
            "words": F.sum("words").over(cumulative_window),
        }
    )


def forecast_vocabulary(curve: DataFrame, growth: float) -> DataFrame:
    """Fit Heaps' law, ``vocabulary = k * words ** exponent``, and extrapolate to ``growth`` times the word count.

    Topics with fewer than three points on their curve are excluded.
    """
    y, x = F.ln("vocabulary"), F.ln("words")
    fits = curve.groupBy("topic").agg(
        F.count("*").alias("points"),
        (F.min("vocabulary") == F.max("vocabulary")).alias("flat"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.max("words").alias("words"),
        F.max("vocabulary").alias("vocabulary"),
    )
    forecast = F.exp(
        F.col("intercept") + F.col("slope") * F.ln(F.col("words") * float(growth))
    )
    return fits.filter(F.col("points") >= MIN_POINTS).select(
        "topic",
        "words",
        "vocabulary",
        F.when(F.col("flat"), 0.0).otherwise(F.col("slope")).alias("exponent"),
        F.when(F.col("flat"), F.col("vocabulary").cast("double"))
        .otherwise(forecast)
        .alias("forecast"),
    )

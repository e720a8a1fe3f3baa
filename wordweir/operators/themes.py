"""Cluster messages into recurring themes.

The model is a mixture of unigrams (Nigam et al., 2000): each message has one theme, and each theme has its own
word distribution. This suits short messages better than models that mix themes within a document. The model is a
table with one row per ``word`` and its per-theme counts in ``tallies``. It grows with the vocabulary and is never
collected to the driver. A null sentinel word is appended once to every message, so its row counts messages.

Messages and their posteriors stay in cached blocks. Each iteration shuffles only the word-theme counts and
releases the previous iteration's data.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.functions.text import split_words
from wordweir.operators.blocks import Chunk, WordBlocks, word_blocks
from wordweir.operators.keyed import top_n_by_key
from wordweir.schemas import MESSAGE_ID_COLUMNS
from wordweir.session import materialize, scratch, scratch_folder

SMOOTHING = 0.1
# Checkpoint the posteriors at this interval to bound their lineage and the recomputation after an executor is lost.
PASSES_PER_CHECKPOINT = 25


class _ThemePosteriors(NamedTuple):
    """Per-message word ``counts``, ``lengths`` and theme posteriors (``shares``), plus the total log-likelihood."""

    counts: np.ndarray
    lengths: np.ndarray
    shares: np.ndarray
    likelihood: float = 0.0


def fit_themes(messages: DataFrame, themes: int, tolerance: float = 1e-3) -> DataFrame:
    """Fit and return the model using collapsed expectation maximization with a fixed pseudo-random initialization.

    Each iteration updates every message's theme posteriors from the counts of all other messages. The fit
    converges once the per-word log-likelihood gain is below both ``tolerance`` and the previous iteration's gain.
    The likelihood is bounded, so convergence is guaranteed.
    """
    if themes < 1 or tolerance <= 0:
        raise ValueError("there must be at least one theme, and a positive tolerance")
    spark = messages.sparkSession
    initial_theme = F.pmod(F.hash(*MESSAGE_ID_COLUMNS), themes)
    with scratch(spark, "themes") as materialize_temp, scratch_folder(
        spark, "theme-shares"
    ) as checkpoint_dir:
        initialized = materialize_temp(
            _with_words(messages).select("msg_value", initial_theme.alias("value"))
        )
        with word_blocks(
            _with_words(initialized).select(_words_with_null_sentinel(), "value")
        ) as blocks:
            return _fit(blocks, themes, tolerance, checkpoint_dir)


def assign_themes(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Return the messages that have nonempty ``words``, each with its most likely ``theme``."""
    nonempty_messages = _with_words(messages).drop("words")
    with_ids = materialize(
        nonempty_messages.withColumn("id", F.monotonically_increasing_id()),
        "theme-messages",
    )
    if model.isEmpty():
        return _with_words(with_ids.drop("id")).withColumn("theme", F.lit(0))
    themes = len(model.first().tallies)
    theme_sums = (
        F.sum(F.when(F.col("word").isNotNull(), F.col("tallies")[theme]).otherwise(0))
        for theme in range(themes)
    )
    vocabulary_size, totals = model.agg(F.count("*"), F.array(*theme_sums)).first()
    predict = partial(
        _predict_themes, totals=np.array(totals) + vocabulary_size * SMOOTHING
    )
    with word_blocks(
        _with_words(with_ids).select(
            _words_with_null_sentinel(), F.col("id").alias("value")
        )
    ) as blocks:
        predictions = blocks.look_up(
            blocks.chunks, blocks.from_table(model, "tallies", themes), predict
        )
        prediction_arrays = predictions.map(lambda row: row[1].values).toDF(
            "id ARRAY<BIGINT>, theme ARRAY<INT>"
        )
        assignments = materialize(
            prediction_arrays.select(F.inline(F.arrays_zip("id", "theme"))),
            "message-themes",
        )
    return _with_words(with_ids.join(assignments, "id")).select(
        *nonempty_messages.drop("id").columns, "words", "theme"
    )


def describe_themes(assignments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each theme's message count, ``share`` of all messages, and ``top_words``.

    Words are ranked by distinctiveness: their count in the theme times the log of their lift over all messages.
    """
    counts = materialize(
        assignments.select("theme", _explode_words()).groupBy("theme", "word").count(),
        "theme-counts",
    )
    word_counts = counts.filter(F.col("word").isNotNull())
    theme_sizes = counts.filter(F.col("word").isNull()).select(
        "theme", F.col("count").alias("messages")
    )
    lift = (F.col("count") / F.col("in_theme")) / (
        F.col("of_word") / word_counts.agg(F.sum("count")).scalar()
    )
    weighted_words = (
        word_counts.join(
            word_counts.groupBy("word").agg(F.sum("count").alias("of_word")), "word"
        )
        .join(
            word_counts.groupBy("theme").agg(F.sum("count").alias("in_theme")), "theme"
        )
        .withColumn("weight", F.col("count") * F.ln(lift))
    )
    top_words = (
        top_n_by_key(
            weighted_words,
            ["theme"],
            [F.desc("weight"), F.desc("count"), "word"],
            top_n,
        )
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "top_words"
            )
        )
    )
    share = F.col("messages") / theme_sizes.agg(F.sum("messages")).scalar()
    return theme_sizes.withColumn("share", share).join(top_words, "theme")


def _with_words(messages: DataFrame) -> DataFrame:
    return messages.filter(F.rtrim("msg_value") != "").withColumn(
        "words", F.array_remove(split_words("msg_value"), "")
    )


def _words_with_null_sentinel() -> Column:
    return F.array_append("words", F.lit(None).cast("string")).alias("words")


def _explode_words() -> Column:
    return F.explode(_words_with_null_sentinel()).alias("word")


def _fit(
    blocks: WordBlocks, themes: int, tolerance: float, checkpoint_dir: str
) -> DataFrame:
    posteriors = blocks.chunks.mapValues(
        lambda chunk: _build_bags_of_words(chunk, np.eye(themes)[:, chunk.values])
    )
    prev_score, prev_gain = -math.inf, -math.inf
    cached_rdds: list[RDD] = []
    try:
        _, totals = _summarize_posteriors(posteriors, themes)
        for iteration in count(1) if blocks.vocabulary_size else ():
            update = partial(
                _update_posteriors, totals=totals + blocks.vocabulary_size * SMOOTHING
            )
            posteriors = blocks.look_up(
                posteriors,
                blocks.sum_by_word(posteriors, _compute_word_theme_counts),
                update,
            )
            if iteration % PASSES_PER_CHECKPOINT == 0:
                posteriors = _checkpoint_rdd(
                    posteriors, f"{checkpoint_dir}/{iteration}"
                )
            cached_rdds.append(posteriors.persist(StorageLevel.MEMORY_AND_DISK))
            log_likelihood, totals = _summarize_posteriors(posteriors, themes)
            # Shuffle cleanup follows the lineage back to the previous iteration's cache, so unpersist that afterwards.
            posteriors.cleanShuffleDependencies(blocking=True)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            score = log_likelihood / totals.sum()
            if score - prev_score < min(tolerance, prev_gain) or score <= prev_score:
                break
            prev_score, prev_gain = score, (
                score - prev_score if prev_score > -math.inf else prev_gain
            )
        return materialize(
            blocks.to_table(
                blocks.sum_by_word(posteriors, _compute_word_theme_counts), "tallies"
            ),
            "theme-model",
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _checkpoint_rdd(rdd: RDD, path: str) -> RDD:
    rdd.saveAsPickleFile(path, batchSize=1)
    rdd.cleanShuffleDependencies(blocking=True)
    return rdd.context.pickleFile(path).partitionBy(rdd.getNumPartitions())


def _summarize_posteriors(posteriors: RDD, themes: int) -> tuple[float, np.ndarray]:
    """Return the total log-likelihood and the expected word count per theme."""
    chunk_stats = posteriors.map(lambda row: row[1].values).map(
        lambda state: np.r_[state.likelihood, state.shares @ state.lengths]
    )
    sums = chunk_stats.fold(np.zeros(1 + themes), np.add)
    return sums[0], sums[1:]


def _build_bags_of_words(chunk: Chunk, theme_probs: np.ndarray) -> Chunk:
    """Return the chunk as one bag of words per message, including the null sentinel, with posteriors as its values."""
    message_indices = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
    pair_keys, counts = np.unique(
        message_indices * len(chunk.vocabulary) + chunk.words, return_counts=True
    )
    message_indices, word_indices = np.divmod(pair_keys, len(chunk.vocabulary))
    posteriors = _ThemePosteriors(
        counts.astype(np.min_scalar_type(counts.max())), chunk.sizes - 1, theme_probs
    )
    return Chunk(
        chunk.vocabulary,
        word_indices.astype(chunk.words.dtype),
        np.bincount(message_indices).astype(np.int32),
        posteriors,
    )


def _compute_word_theme_counts(bags: Chunk) -> np.ndarray:
    counts, _, theme_probs, _ = bags.values
    return np.column_stack(
        [
            bags.sum_by_word(counts * np.repeat(probs, bags.sizes))
            for probs in theme_probs
        ]
    )


def _update_posteriors(
    bags: Chunk, tallies: np.ndarray, totals: np.ndarray
) -> _ThemePosteriors:
    """Recompute posteriors, excluding each message's own contribution from ``tallies`` and the smoothed ``totals``."""
    counts, lengths, theme_probs, _ = bags.values
    word_indices = bags.words.astype(np.intp)
    starts = np.cumsum(bags.sizes) - bags.sizes
    scores = np.empty(theme_probs.shape)
    for theme, (probs, theme_counts, total) in enumerate(
        zip(theme_probs, tallies.T.copy(), totals)
    ):
        leave_one_out_counts = theme_counts[word_indices] - counts * np.repeat(
            probs, bags.sizes
        )
        log_numerator = np.add.reduceat(
            counts * np.log(leave_one_out_counts + SMOOTHING), starts
        )
        scores[theme] = log_numerator - lengths * np.log(total - lengths * probs)
    max_scores = scores.max(axis=0)
    log_likelihoods = max_scores + np.log(np.exp(scores - max_scores).sum(axis=0))
    return _ThemePosteriors(
        counts, lengths, np.exp(scores - log_likelihoods), log_likelihoods.sum()
    )


def _predict_themes(
    chunk: Chunk, tallies: np.ndarray, totals: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return a chunk's message IDs and most likely themes, treating the messages as unseen by the model."""
    bags = _build_bags_of_words(chunk, np.zeros((len(totals), len(chunk.sizes))))
    return (
        chunk.values.tolist(),
        _update_posteriors(bags, tallies, totals).shares.argmax(axis=0).tolist(),
    )

"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.llm import mcd
from wordweir.llm.tables import content_key, document_id, exclude_rows
from wordweir.llm.text import statistics, transformed_statistics
from wordweir.operators.keyed import join_skewed, top_n_by_key
from wordweir.session import (
    MaterializeFn,
    broadcast_table_if_small,
    materialize,
    scratch,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Minimum standard deviation per feature. Most prose has no symbols or repeats, so without a floor
# a single occurrence would give an infinite distance.
_FLOORS = {
    "size": 0.7,
    "word_length": 0.08,
    "symbols": 0.04,
    "capitals": 0.08,
    "dup_lines": 0.2,
    "repeats": 0.15,
}
_PRIOR_WORDS = 10
_CONTENT_KEY_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class OutlierConfig:
    """Settings for the robust covariance fit and the outlier threshold."""

    # Fraction of each group used for the estimate. The rest can be outliers without affecting it.
    support: float = 0.6
    # Expected false positive rate for normally distributed features.
    false_rejections: float = 1e-6
    # Smaller (language, source) groups fall back to the language model, and rare languages to the corpus model.
    min_group: int = 50
    tolerance: float = 0.01


def evaluate_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return text statistics, ``base_failed``, ``kept``, ``distance`` and ``peer_group`` for each row of ``docs``.

    A document fails the base rules if it has fewer than 10 words or more than 20% of them are in repeated
    windows. The remaining documents are used to fit a minimum covariance determinant (MCD) estimate of the
    transformed statistics per ``lang`` and ``source``, and are kept unless their Mahalanobis ``distance`` exceeds
    the outlier threshold. Text is read once and never shuffled.

    Null or empty text fails the base rules, and failing rows have a null distance. A null language or source is
    treated as a distinct value. Duplicate rows are counted separately and get the same result. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _compute_quality_results(docs, config).drop("content_key")


def drop_low_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return exclude_rows(
        docs,
        _compute_quality_results(docs, config).filter(~F.col("kept")),
        content_key(*_CONTENT_KEY_COLUMNS),
    )


def _compute_quality_results(docs: DataFrame, config: OutlierConfig) -> DataFrame:
    feature_exprs = transformed_statistics(_PRIOR_WORDS)
    threshold = mcd.chi_square_quantile(1 - config.false_rejections, len(_FLOORS))
    squared_distance = F.when(~F.col("base_failed"), mcd.squared_distance(len(_FLOORS)))
    with scratch(docs.sparkSession, "quality") as checkpoint:
        doc_stats = docs.select(
            document_id(),
            content_key(*_CONTENT_KEY_COLUMNS),
            _scope_hashes(),
            statistics(),
        )
        features = checkpoint(
            doc_stats.selectExpr(
                "*",
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
                f"array({', '.join(feature_exprs[name] for name in _FLOORS)}) AS x",
            )
        )
        models = _fit_group_models(
            features.filter(~F.col("base_failed")), config, checkpoint
        )
        results = join_skewed(
            features,
            broadcast_table_if_small(models, mcd.MAX_BROADCAST_MODELS),
            ["scopes"],
            "left",
        ).select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            F.coalesce(squared_distance <= threshold, F.lit(False)).alias("kept"),
            F.sqrt(F.abs(squared_distance)).alias("distance"),
            F.when(
                ~F.col("base_failed"),
                F.lit(["source", "lang", "corpus"])[F.col("level")],
            ).alias("peer_group"),
            "content_key",
        )
        return materialize(results, "quality-verdicts")


def _scope_hashes() -> Column:
    """Return hashed grouping keys for each scope, narrowest first: (language, source), language and corpus."""
    return F.array(content_key("lang", "source"), content_key("lang"), F.lit(0)).alias(
        "scopes"
    )


def _fit_group_models(
    features: DataFrame, config: OutlierConfig, checkpoint: MaterializeFn
) -> DataFrame:
    """Fit a model for each (language, source) group, using its narrowest scope with enough documents."""
    scopes = (
        features.groupBy("scopes")
        .count()
        .select("*", F.posexplode("scopes").alias("level", "scope"))
    )
    sizes = scopes.groupBy("scope").agg(F.sum("count").alias("size"))
    eligible = join_skewed(scopes, sizes, ["scope"]).filter(
        (F.col("size") >= config.min_group) | (F.col("level") == 2)
    )
    selected = checkpoint(
        top_n_by_key(eligible, ["scopes"], ["level"], 1).select(
            "scopes", "level", "scope"
        )
    )
    points = features.select(F.explode("scopes").alias("scope"), "x")
    points = checkpoint(
        join_skewed(
            points,
            broadcast_table_if_small(selected.select("scope").distinct()),
            ["scope"],
            "left_semi",
        )
    )
    models = mcd.fit(
        points, list(_FLOORS.values()), config.support, config.tolerance, checkpoint
    )
    return checkpoint(join_skewed(selected, models, ["scope"]).drop("scope"))

"""Score document quality from text statistics using regularized quadratic discriminant analysis (Friedman, 1989)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.llm.tables import normalize_binary_labels, document_id
from wordweir.llm.text import statistics, transformed_statistics
from wordweir.session import materialize

_FEATURES = transformed_statistics(prior_words=1)
# Keeps the covariance matrix invertible when a feature is constant across the training rows.
_RIDGE = 1e-4


@dataclass(frozen=True)
class ClassGaussian:
    """Gaussian distribution for one class. The covariance is factorized once, at fit time."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self) -> Column:
        """Return the log density of the vector ``x``, up to a constant, with the inverse Cholesky factor inlined."""
        whitened = (
            " + ".join(
                f"{row[j]!r}D * (x[{j}] - {self.mean.item(j)!r}D)" for j in range(i + 1)
            )
            for i, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        )
        squared_distance = F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))
        return -squared_distance / 2 - float(np.log(np.diag(self.cholesky)).sum())


@dataclass(frozen=True)
class DiscriminantModel:
    """Prior log odds of label 1 and one Gaussian per label. ``classes`` is empty unless both had training rows."""

    prior_log_odds: float
    classes: tuple[ClassGaussian, ...]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for rows from ``extract_document_features``."""
        log_odds = F.lit(self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density() - self.classes[0].log_density()
        return features.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the feature vector ``x`` of transformed statistics, computed from the text alone."""
    return docs.select(document_id(), statistics()).selectExpr(
        "doc_id", f"array({', '.join(_FEATURES.values())}) AS x"
    )


def fit_discriminant(
    features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.6,
    shrinkage: float = 0.002,
) -> DiscriminantModel:
    """Fit on all labeled rows in one aggregation, collecting only the per-class counts, means and covariances.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward its diagonal by
    ``shrinkage``.
    """
    dims = range(len(_FEATURES))
    covariance_exprs = (
        f"covar_pop(x[{min(pair)}], x[{max(pair)}])" for pair in product(dims, dims)
    )
    moments = (
        features.join(normalize_binary_labels(labels), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"array({', '.join(f'avg(x[{dim}])' for dim in dims)}) AS mean"),
            F.expr(f"array({', '.join(covariance_exprs)}) AS covariance"),
        )
    )
    class_stats = sorted(moments.collect())
    class_counts = {0: 0, 1: 0} | {row.label: row.n for row in class_stats}
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if len(class_stats) < 2:
        return DiscriminantModel(prior_log_odds, ())
    covariances = np.array([row.covariance for row in class_stats]).reshape(
        2, len(dims), len(dims)
    )
    pooled_cov = np.average(
        covariances, axis=0, weights=[class_counts[0], class_counts[1]]
    )
    gaussians = []
    for row, class_cov in zip(class_stats, covariances):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + _RIDGE
        )
        gaussians.append(
            ClassGaussian(np.array(row.mean), np.linalg.cholesky(shrunk_cov))
        )
    return DiscriminantModel(prior_log_odds, tuple(gaussians))


def score_quality(docs: DataFrame, labels: DataFrame, **settings: float) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return ``doc_id`` and ``score`` for every row of ``docs``.

    Text is read once and never shuffled. Null text is scored as empty, and duplicate rows are counted separately.
    Labels go through ``normalize_binary_labels``; if either class is missing, every score is the smoothed prior
    of label 1. Other columns are ignored, and empty input returns an empty result.
    """
    features = materialize(extract_document_features(docs), "quality-features")
    return fit_discriminant(features, labels, **settings).score(features)

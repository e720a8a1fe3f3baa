"""A factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to the log odds. This captures interactions, such as an insult and a group name that are only toxic together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.llm.tables import normalize_binary_labels, document_id, collect_top_values
from wordweir.llm.text import terms
from wordweir.operators.keyed import top_n_by_key
from wordweir.session import MaterializeFn, scratch

_ROWS_PER_BLOCK = 256
_WEIGHT_RATE, _VECTOR_RATE = 2.0, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Features take ``max_rows * max_terms`` bits of memory, regardless of text length."""

    # Maximum number of labelled documents, sampled by a hash of their id.
    max_rows: int = 50_000
    # Maximum number of features: the terms most associated with the label, plus the most frequent for interactions.
    max_terms: int = 4096
    factors: int = 8
    steps: int = 1000
    # Regularization strengths for weights and vectors, relative to the loss summed over all rows. Spurious
    # association with the label grows as the square root of term frequency, so the penalties scale the same way.
    weight_penalty: float = 0.07
    vector_penalty: float = 0.7
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with one weight and one row of ``vectors`` per feature hash. ``hashes`` is sorted ascending."""

    hashes: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a binary feature matrix. Pairwise interactions take linear time."""
        squared_norms = np.square(self.vectors).sum(axis=1)
        interactions = (
            np.square(features @ self.vectors).sum(axis=1) - features @ squared_norms
        ) / 2
        return self.bias + features @ self.weights + interactions

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for every row, without a shuffle.

        Null or empty text has no terms and is scored from the bias alone. Other columns are ignored.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, features in _iter_presence_matrices(batches, self.hashes):
                scores = _sigmoid(self.log_odds(features.astype(np.float64)))
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return docs.select(document_id(), _hashed_terms()).mapInArrow(
            score_batches, "doc_id BIGINT, score DOUBLE"
        )


def fit_factorization_machine(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model to ``labels`` (``doc_id``, ``label``), preprocessed by ``normalize_binary_labels``.

    Documents are deduplicated by id. With no labelled rows, every score is 0.5. The result is independent of
    row order and partitioning.
    """
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    labelled = normalize_binary_labels(labels).join(
        docs.select(document_id()), "doc_id", "left_semi"
    )
    with scratch(docs.sparkSession, "toxicity") as materialize:
        sampled_labels = F.broadcast(
            labelled.orderBy(sample_key).limit(config.max_rows)
        )
        texts = docs.select(document_id(), "text").join(sampled_labels, "doc_id")
        sample = materialize(
            top_n_by_key(
                texts.select("doc_id", "label", _hashed_terms()),
                ["doc_id"],
                ["terms"],
                1,
            )
        )
        hashes = _select_feature_hashes(sample, config.max_terms, materialize)

        def pack_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, features in _iter_presence_matrices(batches, hashes):
                bits = pa.array(map(bytes, np.packbits(features, axis=1)), pa.binary())
                yield block.select(["doc_id", "label"]).append_column("bits", bits)

        rows = (
            sample.mapInArrow(pack_features, "doc_id BIGINT, label INT, bits BINARY")
            .toArrow()
            .sort_by("doc_id")
        )
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
        len(rows), -(-len(hashes) // 8)
    )
    return _minimise_loss(hashes, bits, rows["label"].to_numpy(), config)


def _hashed_terms() -> Column:
    return F.expr(
        f"array_distinct(transform({terms('text')}, term -> hash(term))) AS terms"
    )


def _select_feature_hashes(
    sample: DataFrame, limit: int, materialize: MaterializeFn
) -> np.ndarray:
    """Select up to ``limit`` hashes: half by a likelihood-ratio test against the label prior, half by frequency."""
    prior = sample.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    counts = sample.select(F.explode("terms").alias("term"), "label").groupBy("term")
    counts = materialize(
        counts.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).filter(
            "n > 1"
        )
    )
    n, n_pos = F.col("n"), F.col("ones")
    llr = sum(
        F.zeroifnull(k * F.log(k / (n * p)))
        for k, p in ((n_pos, prior), (n - n_pos, 1 - prior))
    )
    predictive, frequent = (
        collect_top_values(counts, "term", metric, limit // 2) for metric in (llr, n)
    )
    return np.unique(np.array(predictive + frequent, np.int32))


def _iter_presence_matrices(
    batches: Iterator[pa.RecordBatch], hashes: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of rows, each with a boolean matrix marking which ``hashes`` occur in each row's terms."""
    vocabulary = pa.array(hashes)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            columns = (
                pc.index_in(block["terms"].flatten(), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            rows = np.repeat(
                np.arange(len(block)), block["terms"].value_lengths().to_numpy()
            )
            features = np.zeros((len(block), len(hashes)), bool)
            features[rows[columns >= 0], columns[columns >= 0]] = True
            yield block, features


def _minimise_loss(
    hashes: np.ndarray, bits: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise the regularized logistic loss over mini-batches: weights by FTRL, vectors by proximal AdaGrad.

    The vector penalty is ramped up gradually because all-zero vectors cannot recover. Vectors that only overfit
    then shrink to zero, while those of informative interactions remain.
    """
    rng = np.random.default_rng(config.seed)
    frequencies = sum(
        (np.unpackbits(row, count=len(hashes)) for row in bits),
        np.zeros(len(hashes), np.float32),
    )
    penalty_scale = np.sqrt(frequencies)
    vectors = rng.normal(0, 0.01, (len(hashes), config.factors)).astype(np.float32)
    vector_grad_sq = np.zeros_like(frequencies)
    # The bias is stored as the last weight and is not regularized.
    weights, ftrl_z, weight_grad_sq, penalties = np.zeros(
        (4, len(hashes) + 1), np.float32
    )
    batch_size = min(_ROWS_PER_BLOCK, len(labels))
    for step in range(config.steps if batch_size else 0):
        rows = rng.choice(len(labels), batch_size, replace=False)
        features = np.unpackbits(bits[rows], axis=1, count=len(hashes)).astype(
            np.float32
        )
        model = FactorizationMachine(hashes, weights[-1], weights[:-1], vectors)
        errors = (_sigmoid(model.log_odds(features)) - labels[rows]).astype(np.float32)
        batch_fraction = batch_size / len(labels)

        grad = np.append(errors @ features, errors.sum())
        ftrl_z += (
            grad
            - (np.sqrt(weight_grad_sq + grad**2) - np.sqrt(weight_grad_sq))
            * weights
            / _WEIGHT_RATE
        )
        weight_grad_sq += grad**2
        penalties[:-1] += config.weight_penalty * batch_fraction * penalty_scale
        weights = (
            -_WEIGHT_RATE
            * (ftrl_z - ftrl_z.clip(-penalties, penalties))
            / (1 + np.sqrt(weight_grad_sq))
        )

        vector_grad = (
            features.T @ (errors[:, None] * (features @ vectors))
            - grad[:-1, None] * vectors
        )
        vector_grad_sq += np.square(vector_grad).sum(axis=1)
        learning_rate = _VECTOR_RATE / (1 + np.sqrt(vector_grad_sq))
        vectors -= learning_rate[:, None] * vector_grad
        shrinkage = (
            learning_rate
            * penalty_scale
            * (config.vector_penalty * batch_fraction * (step + 1) / config.steps)
        )
        vectors *= (
            1
            - shrinkage / np.maximum(np.linalg.norm(vectors, axis=1) + 1e-12, shrinkage)
        )[:, None]
    return FactorizationMachine(
        hashes, float(weights[-1]), weights[:-1].astype(float), vectors.astype(float)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

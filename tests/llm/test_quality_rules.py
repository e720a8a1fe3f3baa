"""Tests for text statistics (vs. Python), the robust MCD fit (vs. NumPy), and low-quality document detection."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    TEXTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wordweir.llm import mcd
from wordweir.llm.quality_rules import drop_low_quality, evaluate_quality
from wordweir.llm.text import statistics
from wordweir.session import scratch


def compute_reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    chars = "".join(words)
    symbol_count, uppercase_count = sum(char in "#*$%&|<>" for char in chars), sum(
        map(str.isupper, chars)
    )
    return (
        len(words),
        len(chars),
        symbol_count,
        uppercase_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark, sample_dir):
    rng = Random(5)
    texts = [text for _, text in edge_case_texts()] + [
        row["text"] for row in read_sample_rows(sample_dir, "documents")
    ]
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "É#\n",
        "\n",
        " \r\n",
        "\x0b",
        "\x0c",
        "\u2003",
        "\x85",
        "😀 ",
    ]
    texts += ["".join(rng.choices(fragments, k=size % 60)) for size in range(300)]
    stats_df = create_df(spark, enumerate(texts), TEXTS_SCHEMA).select(
        "doc_id", statistics()
    )
    assert collect_sorted_rows(stats_df) == [
        (doc_id, *compute_reference_statistics(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("share", "dimensions", "tabled"),
    [(0.5, 1, 0.455), (0.95, 2, 5.991), (0.975, 6, 14.449)],
)
def test_chi_square_quantiles_match_reference_tables(share, dimensions, tabled):
    assert mcd.chi_square_quantile(share, dimensions) == pytest.approx(tabled, abs=1e-3)


def test_mcd_fit_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(6)
    inliers = {
        1: rng.multivariate_normal(
            [0, 5, -3], [[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]], 1500
        ),
        2: rng.multivariate_normal(
            [9, 0, 0], [[2, -1, 0.5], [-1, 1, 0], [0.5, 0, 1]], 1500
        ),
    }
    # Multivariate outliers: each individual coordinate is within the inlier range.
    outliers = {
        1: rng.normal([2.5, 2.5, -3], 0.5, (500, 3)),
        2: rng.normal([12.5, 2.5, -2], 0.5, (500, 3)),
    }
    rows = [
        (scope, x)
        for points in (inliers, outliers)
        for scope in points
        for x in points[scope].tolist()
    ]
    with scratch(spark, "fit") as materialize:
        points_df = materialize(
            spark.createDataFrame(rows, "scope BIGINT, x ARRAY<DOUBLE>")
        )
        models = collect_sorted_rows(
            mcd.fit(points_df, [0.01] * 3, 0.6, 0.01, materialize)
        )
    assert len(models) == 2
    for scope, mean, precision in models:
        assert mean == pytest.approx(inliers[scope].mean(axis=0), abs=0.1)
        eigenvalues = np.linalg.eigvals(
            np.reshape(precision, (3, 3)) @ np.cov(inliers[scope].T)
        )
        assert eigenvalues == pytest.approx(1, abs=0.15)


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = Random(7)

    def random_text():
        return generate_text(rng, rng.randint(30, 400))

    valid_rows = [(generate_text(rng, 300_000), "en", "news")] + [
        (random_text(), "en", "news") for _ in range(159)
    ]
    valid_rows += [(random_text().upper(), "en", "wire") for _ in range(55)]
    valid_rows += [
        (random_text(), "en", "rare"),
        (random_text(), "xx", "news"),
        (random_text(), None, None),
    ]
    low_quality_rows = [
        (random_text().upper(), "en", "news"),
        (random_text().replace(" ", " | "), "en", "news"),
        (random_text().replace(" ", "$$$ "), "en", "rare"),
        (random_text(), "en", "wire"),
        ("Far too short.", "en", "news"),
        ("over and over again it goes " * 20, "en", "news"),
        (None, "en", "news"),
    ]
    docs_df = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(valid_rows + low_quality_rows)],
        f"{TEXTS_SCHEMA}, lang STRING, source STRING",
    )
    results = sorted(evaluate_quality(with_conflicting_columns(docs_df)).collect())
    assert [row.kept for row in results] == [True] * len(valid_rows) + [False] * len(
        low_quality_rows
    )
    assert [row.base_failed for row in results[-4:]] == [False, True, True, True]
    assert [row.peer_group for row in results[214:218]] == [
        "source",
        "lang",
        "corpus",
        "corpus",
    ]
    assert all((row.distance is None) == row.base_failed for row in results)


def test_drop_low_quality_preserves_valid_rows_and_drops_base_rule_failures(spark):
    rng = Random(8)
    valid_rows = [(doc_id, generate_text(rng, 40)) for doc_id in (None, 1, 2, 3)]
    valid_rows += valid_rows[:2]
    docs_df = documents(
        spark,
        [
            *valid_rows,
            (None, None),
            (1, "short"),
            (4, ""),
            (5, "z" * 20_000),
            (6, "a " * 100_000),
        ],
    )
    assert collect_sorted_rows(drop_low_quality(docs_df)) == collect_sorted_rows(
        documents(spark, valid_rows)
    )


def test_evaluate_quality_handles_empty_input(spark):
    assert collect_sorted_rows(evaluate_quality(documents(spark, []))) == []

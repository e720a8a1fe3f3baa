"""Tests for the Hamming join and near-duplicate grouping, checked against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.support import documents, edge_case_texts, generate_text
from tests.support import collect_sorted_rows
from wordweir.llm import queries
from wordweir.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from wordweir.session import default_settings, scratch


def find_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_reference_groups(texts):
    shingles = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    roots = find_components(
        shingles,
        (
            (a, b)
            for a, b in pairs
            if 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] += rng.choice("xyz")
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries.NEAR_DUPLICATES_SQL,
        sample_dir,
    )


def test_signature_distances_are_binomial_and_within_radius():
    config = MinHashConfig(shingle_words=1)
    distances = []
    for trial in range(2000):
        texts = (
            " ".join(f"{trial}w{k}" for k in range(start, start + 45)).encode()
            for start in (0, 5)
        )
        signature_a, signature_b = (
            config.signature(config.shingle_set(text)).view(np.uint8) for text in texts
        )
        distances.append((signature_a != signature_b).sum())
    assert np.mean(distances) == pytest.approx(144 * 0.2, abs=0.5) and np.std(
        distances
    ) == pytest.approx(4.8, abs=0.3)
    assert max(distances) <= config.radius == 47


def test_hamming_join_components_match_brute_force(spark):
    config = MinHashConfig(
        chunks=4, chunk_size=4, bits=2, miss_chance=0.01, block_documents=4
    )
    rng = Random(12)
    assert (config.radius, config.radius // config.chunks) == (6, 1)
    values = np.zeros((150, 4, 8), np.uint8)
    values[:, :, :4] = np.reshape(rng.choices(range(4), k=150 * 16), (150, 4, 4))
    expected_edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if (values[a] != values[b]).sum() <= 6
    ]
    rows = list(enumerate(values.view("<i8").reshape(150, 4).tolist()))
    with scratch(spark, "join") as materialize:
        signatures_df = materialize(
            spark.createDataFrame(rows, "doc_id BIGINT, signature ARRAY<BIGINT>")
        )
        edges = collect_sorted_rows(
            find_hamming_edges(signatures_df, config, materialize)
        )
    assert len(expected_edges) > 10 and find_components(
        range(150), edges
    ) == find_components(range(150), expected_edges)


def test_tiling_skewed_groups_preserves_connected_components(spark, monkeypatch):
    rng = Random(13)
    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    words = [f"w{k}" for k in range(60)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    # The first two have a Jaccard similarity of exactly 0.8. The third is below the threshold with both.
    boundary_texts = [
        " ".join(words[:49]),
        " ".join(words[5:54]),
        " ".join(words[11:60]),
    ]
    short_texts = [
        "Two words",
        "two\tWORDS\n",
        "two",
        "ÉCOLE x",
        "éCOLE x",
        "",
        None,
        " ",
    ]
    variants = [mutate_text(rng, base_text, rng.randint(1, 7)) for _ in range(140)]
    texts = [
        *[base_text] * 60,
        *variants,
        *chain,
        *boundary_texts,
        *short_texts,
        *(generate_text(rng, 80) for _ in range(30)),
    ]
    texts = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    monkeypatch.setattr("wordweir.llm.near_duplicates.NARROW_ROWS", -1)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        groups_df = near_duplicate_groups(
            documents(spark, texts), MinHashConfig(block_documents=16)
        )
    assert collect_sorted_rows(groups_df) == find_reference_groups(texts)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = edge_case_texts()
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*texts, (0, mutate_text(Random(14), dict(texts)[-6], 50))])
    )
    assert deduplicated_df.dtypes == documents(spark, []).dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        None,
        -21,
        -20,
        *range(-10, -3),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []

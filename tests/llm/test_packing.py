"""Tests for bucket boundaries, checked against exhaustive search, and for the resulting batches."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, encode, edge_case_texts, generate_text
from tests.support import create_df, collect_sorted_rows
from wordweir.llm.packing import (
    assign_batches,
    fill_batches,
    compute_bucket_boundaries,
    pack_documents,
)
from wordweir.llm.records import read_records, write_records

SETTINGS = {"max_length": 256, "buckets": 4, "token_budget": 1000}


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(boundary for boundary in boundaries if boundary >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    boundaries = compute_bucket_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    )
    candidates = (
        (*inner, max_length)
        for size in range(num_buckets)
        for inner in combinations(shorter_lengths, size)
    )
    assert len(boundaries) <= num_buckets and count_padded_tokens(boundaries) == min(
        map(count_padded_tokens, candidates)
    )


def test_packs_each_token_once_into_full_batches_regardless_of_partitioning(spark):
    rng = Random(3)
    texts = [
        (doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(200)
    ] + edge_case_texts()
    rows = collect_sorted_rows(pack_documents(documents(spark, texts), **SETTINGS))
    assert rows == collect_sorted_rows(
        pack_documents(documents(spark, texts[::-1]).repartition(5), **SETTINGS)
    )

    token_counts = ((doc_id, len(encode(text)) + 1) for doc_id, text in texts)
    expected = (
        (doc_id, start, min(count - start, 256))
        for doc_id, count in token_counts
        for start in range(0, count, 256)
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    boundaries = sorted({row[4] for row in rows})
    batches = defaultdict(list)
    for _, _, n_tokens, bucket, padded_length, batch_id, slot in rows:
        assert (
            padded_length
            == boundaries[bucket]
            == min(boundary for boundary in boundaries if boundary >= n_tokens)
        )
        batches[batch_id, padded_length].append(slot)
    assert len(boundaries) == 4 and sorted(batch_id for batch_id, _ in batches) == list(
        range(len(batches))
    )
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        assert len(slots) == 1000 // length or (batch_id + 1, length) not in batches


def test_filled_batches_contain_right_padded_token_ids(spark, location):
    texts = [
        (doc_id, generate_text(Random(doc_id), doc_id * 7)) for doc_id in range(30)
    ]
    write_records(documents(spark, texts), location)
    batches_df = fill_batches(
        pack_documents(documents(spark, texts), **SETTINGS),
        read_records(spark, location),
        70_000,
    )
    sequences = []
    for _, padded_length, doc_ids, lengths, ids in collect_sorted_rows(batches_df):
        for doc_id, length, row in zip(
            doc_ids, lengths, np.frombuffer(ids, "<u4").reshape(-1, padded_length)
        ):
            sequences.append((doc_id, row[:length].tolist()))
            assert (row[length:] == 70_000).all()
    encoded_docs = ((doc_id, [*encode(text), 0]) for doc_id, text in texts)
    assert sorted(sequences) == sorted(
        (doc_id, ids[start : start + 256])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 256)
    )


def test_empty_input_returns_no_batches(spark):
    assert collect_sorted_rows(pack_documents(documents(spark, []))) == []


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        assign_batches(
            create_df(
                spark,
                [(1, 0, 11)],
                "doc_id BIGINT, first_token BIGINT, n_tokens BIGINT",
            ),
            2,
            10,
        )

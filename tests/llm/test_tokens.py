"""Tests that piecewise encoding and incremental token counts match full-text tokenization."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TEXTS_SCHEMA,
    documents,
    encode,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wordweir.llm import tokens
from wordweir.llm.edit_counts import (
    EDITS_TYPE,
    apply_edit_log,
    apply_edits,
    build_trees,
)
from wordweir.session import materialize

# Edge cases for the pre-tokenizer regex: contractions, whitespace runs and variants, digits, special tokens.
FRAGMENTS = [
    *"ab Z9.,'<\n\t\x1c\x85\u00a0\u2003\u3000é漢😀",
    "  ",
    " \n",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]
EDIT_LOG_SCHEMA = (
    "doc_id BIGINT, sequence BIGINT, start BIGINT, length BIGINT, replacement STRING"
)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_tokenizer())


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [encode(text) for text in texts]


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(tokens.read_tokenizer()) | {"normalizer": {"type": "NFC"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(str(path))


def test_split_batches_by_size_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 10)
    texts = ["", "a" * 35, "b", "", "c" * 9, ""]
    batches = list(tokens.split_batches_by_size([pa.record_batch({"text": texts})]))
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_token_counts_stay_exact_after_repeated_edits_to_materialized_trees(spark):
    rng = Random(1)

    def random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: random_text(rng.choice([3, 400])) for doc_id in range(150)}
    trees_df = build_trees(create_df(spark, texts.items(), TEXTS_SCHEMA))
    for _ in range(2):
        edits = {doc_id: [] for doc_id in texts}
        for doc_id in list(texts) * 12:
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 2, 5, 150])
            edits[doc_id].append(
                (start, length, replacement := random_text(rng.choice([0, 2, 2, 500])))
            )
            texts[doc_id] = text[:start] + replacement + text[start + length :]
        joined_df = trees_df.join(
            spark.createDataFrame(edits.items(), f"doc_id BIGINT, edits {EDITS_TYPE}"),
            "doc_id",
        )
        trees_df = materialize(apply_edits(joined_df), "trees")
        expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()]
        assert (
            collect_sorted_rows(trees_df.select("doc_id", "text", "n_tokens"))
            == expected
        )


def test_small_edits_reencode_incrementally_and_invalid_edits_are_clamped(spark):
    long_text = generate_text(Random(2), 50_000)
    cases = [
        (0, long_text, [(1000, 3, "new words")]),
        (
            1,
            "abc",
            [
                (-5, 1, None),
                (99, 99, "!"),
                (1, None, "-"),
                (0, -4, ""),
                (None, 2, "x"),
                None,
            ],
        ),
        (2, "abc", None),
        (3, None, [(0, 0, "from nothing")]),
    ]
    edited_df = apply_edits(
        build_trees(spark.createDataFrame(cases, f"{TEXTS_SCHEMA}, edits {EDITS_TYPE}"))
    )
    rows = collect_sorted_rows(
        edited_df.select("doc_id", "text", "n_tokens", "encoded_chars")
    )
    assert [row[1] for row in rows] == [
        f"{long_text[:1000]}new words{long_text[1003:]}",
        "b-c!",
        "abc",
        "from nothing",
    ]
    assert all(n_tokens == len(encode(text)) for _, text, n_tokens, _ in rows)
    assert 0 < rows[0][3] < 200 and rows[2][3] == 0


def test_edit_log_is_deduplicated_and_applied_in_sequence_order(spark):
    trees_df = build_trees(
        create_df(
            spark, [(1, "b"), (1, "b"), (2, "idle"), (None, "no id")], TEXTS_SCHEMA
        )
    )
    edit_log = [
        (1, 2, 2, 0, " c"),
        (1, 2, 2, 0, " c"),
        (1, None, 0, 0, "a"),
        (7, 0, 0, 0, "x"),
        (None, 0, 0, 0, "x"),
    ]
    edited_df = apply_edit_log(
        trees_df, with_conflicting_columns(create_df(spark, edit_log, EDIT_LOG_SCHEMA))
    )
    expected = [(None, "no id"), (1, "ab c"), (2, "idle")]
    assert collect_sorted_rows(edited_df.select("doc_id", "text", "n_tokens")) == [
        (*row, len(encode(row[1]))) for row in expected
    ]


@pytest.mark.parametrize("count", [build_trees, tokens.count_tokens])
@pytest.mark.parametrize("texts", [edge_case_texts(), []], ids=["odd", "none"])
def test_counts_tokens_for_every_row(spark, count, texts):
    token_counts = collect_sorted_rows(
        count(documents(spark, texts)).select("doc_id", "n_tokens")
    )
    assert sorted(token_counts, key=str) == sorted(
        ((doc_id, len(encode(text))) for doc_id, text in texts), key=str
    )

"""Tests for word splitting, UTF-8 decoding, batch IDs and store keys."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import PRE_EPOCH_TIMESTAMPS, INVALID_NUMBERS, INVALID_PARTITIONS
from tests.support import at, create_df, split_into_words
from wordweir.functions import keys
from wordweir.functions.clock import to_batch_id, minute_start
from wordweir.functions.text import (
    decode_utf8,
    is_malformed_utf8,
    split_words,
    word_total,
)


def apply(spark, column_fn, values, data_type="STRING"):
    return (
        create_df(spark, zip(values), f"value {data_type}")
        .select(column_fn("value"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_split_words_splits_only_on_spaces_and_drops_only_trailing_empty_words(spark):
    cases = {
        "a b a": ["a", "b", "a"],
        "": [""],
        " ": [],
        "a ": ["a"],
        " a": ["", "a"],
        "a  a": ["a", "", "a"],
        "a\tb\nc": ["a\tb\nc"],
        "a \n": ["a", "\n"],
        "A a a,": ["A", "a", "a,"],
        "你好 世界　": ["你好", "世界　"],
        None: None,
    }
    assert apply(spark, split_words, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.text(" a\t\n\0\xa0😀"), min_size=20, max_size=60))
def test_word_splitting_matches_python_reference(spark, values):
    assert apply(spark, split_words, values) == [
        None if value is None else split_into_words(value) for value in values
    ]
    assert apply(spark, word_total, values) == [
        len(split_into_words(value)) for value in values
    ]


def test_decoding_replaces_each_maximal_ill_formed_subpart(spark):
    # Synthetic input: every sequence of up to four bytes drawn from the boundaries of UTF-8's byte ranges.
    boundary_bytes = bytes.fromhex(
        "00 61 80 8f 90 9f a0 bd bf c0 c2 e0 e1 ed ef f0 f4 f5"
    )
    values = [
        bytes(combination)
        for length in range(5)
        for combination in product(boundary_bytes, repeat=length)
    ]
    decoded = [value.decode(errors="replace") for value in values]
    assert apply(spark, decode_utf8, [*values, None], "BINARY") == [*decoded, None]
    malformed_flags = [text.encode() != value for text, value in zip(decoded, values)]
    assert apply(spark, is_malformed_utf8, [*values, None], "BINARY") == [
        *malformed_flags,
        False,
    ]


def test_batch_interval_is_start_inclusive_and_end_exclusive(spark):
    first_batch_id = int(at(0).timestamp()) // 5
    timestamps = [at(-1e-6), at(0), at(4.999999), at(5), PRE_EPOCH_TIMESTAMPS[0]]
    assert apply(
        spark, lambda column: to_batch_id(column, 5), timestamps, "TIMESTAMP"
    ) == [first_batch_id - 1, first_batch_id, first_batch_id, first_batch_id + 1, -1]
    assert apply(spark, minute_start, [at(59.999999), at(60)], "TIMESTAMP") == [
        at(0),
        at(60),
    ]


def test_to_batch_id_rejects_zero_interval():
    with pytest.raises(ValueError, match="at least one second"):
        to_batch_id("time", 0)


def test_number_parsing_accepts_only_ascii_digits(spark):
    assert apply(spark, keys.as_number, ["0", "007", "9" * 18]) == [0, 7, 10**18 - 1]
    assert set(apply(spark, keys.as_number, [*INVALID_NUMBERS, None])) == {None}
    assert apply(spark, keys.as_partition, ["0", "10", "9" * 9]) == [0, 10, 10**9 - 1]
    assert set(apply(spark, keys.as_partition, INVALID_PARTITIONS)) == {None}


def test_key_splits_at_last_separator(spark):
    store_keys = ["g:t:10", "g:t:", "plain"]
    assert apply(spark, keys.KEY_LAYOUT.suffix, store_keys) == ["10", "", "plain"]
    assert apply(spark, keys.KEY_LAYOUT.parent, store_keys) == ["g:t", "g:t", ""]
    assert apply(spark, keys.ancestors, ["/a/b/c", "/a", "/a//c"]) == [
        ["/a", "/a/b"],
        [],
        ["/a", "/a/"],
    ]


def test_words_round_trip_through_counter_keys(spark):
    words = ["", "a:b", "wordcount:x", "line\n"]
    assert (
        apply(
            spark,
            lambda column: keys.extract_counter_word(keys.counter_key(F.col(column))),
            words,
        )
        == words
    )

"""Tests that approximate queries stay within their error bounds, using exact results computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    message,
    collect_sorted_rows,
    read_stored_messages,
    word_counts,
    split_into_words,
)
from wordweir.plans import estimates
from wordweir.schemas import MESSAGE_SCHEMA, STORE_ENTRY_SCHEMA
from wordweir.sources.tables import stream_table
from wordweir.streaming.heavy_hitters import CANDIDATES_TABLE, HeavyHitters


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Create a high-cardinality log that no sketch can represent exactly. Each file is skewed toward different words."""
    output_dir = tmp_path_factory.mktemp("wide")
    rng = Random(3)
    (output_dir / "message_log.parquet").mkdir()
    for partition_id in range(3):
        messages = [
            message(
                offset,
                " ".join(
                    f"w{int(rng.paretovariate(0.15)) + 20 * partition_id}"
                    for _ in range(10)
                ),
                rng.uniform(0, 180),
                partition=partition_id,
                sent=-rng.expovariate(0.01),
            )
            for offset in range(8000)
        ]
        pq.write_table(
            create_arrow_table(messages, MESSAGE_SCHEMA),
            output_dir / f"message_log.parquet/{partition_id}.parquet",
        )
    counters = [(f"wordcount:w{i}", "0") for i in range(20_000)]
    pq.write_table(
        create_arrow_table(counters, STORE_ENTRY_SCHEMA),
        output_dir / "kv_entries.parquet",
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    words_by_minute = defaultdict(set)
    for msg in read_stored_messages(data_dir):
        for word in split_into_words(msg.msg_value):
            words_by_minute[
                msg.topic, msg.arrived_at.replace(second=0, microsecond=0)
            ].add(word)
    rows = collect_sorted_rows(estimates.approx_vocabulary(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(words_by_minute)
    cumulative_words = defaultdict(set)
    for topic, minute, *approx_counts in rows:
        cumulative_words[topic] |= words_by_minute[topic, minute]
        assert approx_counts == pytest.approx(
            [len(words_by_minute[topic, minute]), len(cumulative_words[topic])],
            rel=0.05,
            abs=2,
        )


def test_heavy_hitters_include_frequent_words_and_exclude_rare_words(spark, data_dir):
    exact_counts = word_counts(read_stored_messages(data_dir))
    total = exact_counts.total()
    rows = collect_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    assert {word for word, count in exact_counts.items() if count >= total / 1000} <= {
        row[0] for row in rows
    }
    for word, total_words, estimate in rows:
        assert total_words == total
        assert (
            total / 2000
            <= exact_counts[word]
            <= estimate
            <= exact_counts[word] + total / 2000
        )


def test_heavy_hitter_state_has_fixed_size(spark, wide_dir, location):
    job = HeavyHitters(spark, location, one_in=50)
    job.run(stream_table(spark, wide_dir, "message_log"))
    assert [
        job.tables.snapshot(version).read(CANDIDATES_TABLE).count()
        for version in (1, 2, 3)
    ] == [101] * 3


def test_word_frequencies_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    exact_counts = word_counts(read_stored_messages(data_dir))
    total = exact_counts.total()
    rows = collect_sorted_rows(estimates.approx_word_frequencies(spark, data_dir))
    keys = pq.read_table(f"{data_dir}/kv_entries.parquet")["store_key"].to_pylist()
    assert [f"wordcount:{word}" for word, _ in rows] == sorted(
        key for key in keys if key.startswith("wordcount:")
    )
    assert all(exact_counts[word] <= estimate <= total for word, estimate in rows)
    assert sum(
        estimate - exact_counts[word] <= math.ceil(total / 10_000)
        for word, estimate in rows
    ) >= 0.99 * len(rows)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for msg in read_stored_messages(data_dir):
        if msg.sent_at is not None:
            delays[msg.topic].append(
                (msg.arrived_at - msg.sent_at) // timedelta(microseconds=1)
            )
    rows = collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir))
    expected = [
        (topic, percentile, len(delays[topic]))
        for topic in sorted(delays)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for topic, percentile, count, delay in rows:
        sorted_delays = sorted(delays[topic])
        ranks = range(
            bisect_left(sorted_delays, delay) + 1,
            bisect_right(sorted_delays, delay) + 1,
        )
        assert any(
            abs(rank - count * percentile / 100) <= count / 200 + 1 for rank in ranks
        )

"""Test the skew-resistant operators against brute-force reference results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, message, collect_sorted_rows
from wordweir.functions.keys import LAYOUTS
from wordweir.operators import bitmaps, graphs
from wordweir.operators.counts import compute_sliding_window_counts
from wordweir.operators.keyed import join_skewed, reduce_by_key
from wordweir.operators.offsets import split_offsets
from wordweir.operators.ordered import running, aggregate_as_of
from wordweir.operators.positions import split_offset_ranges
from wordweir.operators.ranges import (
    MAX_CELLS,
    split_ranges_into_cells,
    expand_to_finest_cells,
    join_messages_to_cells,
)
from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.session import materialize

OFFSETS = sorted(
    {*Random(1).sample(range(-200, 400), 250), 63, 64, 2**22 - 1, 2**22, 10**15}
)


@pytest.fixture
def log(spark):
    return create_df(
        spark,
        [message(offset, None) for offset in OFFSETS + OFFSETS[::3]],
        MESSAGE_SCHEMA,
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("blocks", [(3,), (2, 3)])
def test_running_totals_accumulate_across_block_boundaries(spark, inclusive, blocks):
    df = create_df(
        spark,
        [(key, offset, offset) for key in "ab" for offset in OFFSETS],
        "key STRING, at BIGINT, total BIGINT",
    )
    prefix_sums = list(accumulate(OFFSETS))
    expected_totals = prefix_sums if inclusive else [None, *prefix_sums]
    result_df = running(
        df, ["key"], "at", {"total": F.sum}, inclusive=inclusive, blocks=blocks
    )
    assert collect_sorted_rows(result_df) == [
        (key, *pair) for key in "ab" for pair in zip(OFFSETS, expected_totals)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_aggregate_as_of_includes_facts_up_to_each_position(spark, inclusive):
    facts_df = create_df(
        spark,
        [("a", offset, offset) for offset in OFFSETS],
        "key STRING, at BIGINT, latest BIGINT",
    )
    positions = list(range(-210, 410, 3))
    probes_df = create_df(
        spark,
        [("a", None), *(("a", pos) for pos in positions * 2), ("b", 5)],
        "key STRING, at BIGINT",
    )
    result_df = aggregate_as_of(
        probes_df,
        facts_df,
        ["key"],
        "at",
        {"latest": F.max},
        inclusive=inclusive,
        blocks=(4,),
    )
    expected = [
        (
            "a",
            pos,
            max(
                (offset for offset in OFFSETS if offset < pos + inclusive), default=None
            ),
        )
        for pos in positions
    ]
    assert collect_sorted_rows(result_df) == [*expected, ("b", 5, None)]


def test_bitmap_counts_exclude_duplicates_and_offset_gaps(spark, log):
    bitmaps_df = bitmaps.build_offset_bitmaps(log)
    assert collect_sorted_rows(bitmaps.get_partition_offset_ranges(bitmaps_df)) == [
        ("t", 0, OFFSETS[0], OFFSETS[-1] + 1, len(OFFSETS))
    ]
    positions = [*range(-260, 460), 2**22, 2**22, 10**18]
    probes_df = create_df(
        spark,
        [("t", 0, pos) for pos in (None, *positions)],
        "topic STRING, partition_id INT, at BIGINT",
    )
    result_df = bitmaps.with_messages_below(probes_df, bitmaps_df, "at").select(
        "at", "below"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0),
        *((pos, sum(offset < pos for offset in OFFSETS)) for pos in positions),
    ]


def test_range_join_matches_each_message_once_for_any_range_length(spark, log):
    spans = [
        (0, 0),
        (9, 3),
        (-5, 1),
        (31, 33),
        (0, 2**22),
        (100, 10**15 + 1),
        (-(2**63), 2**63 - 1),
    ]
    ranges_df = create_df(
        spark,
        [("t", 0, range_id, *span) for range_id, span in enumerate(spans)],
        "topic STRING, partition_id INT, number INT, from_offset BIGINT, until_offset BIGINT",
    )
    cells_df = split_ranges_into_cells(ranges_df)
    assert (
        cells_df.groupBy("number").count().agg(F.max("count")).first()[0] <= MAX_CELLS
    )
    assert collect_sorted_rows(
        join_messages_to_cells(
            log.distinct(), expand_to_finest_cells(cells_df, log)
        ).select("number", "msg_offset")
    ) == [
        (range_id, offset)
        for range_id, (start, end) in enumerate(spans)
        for offset in OFFSETS
        if start <= offset < end
    ]


@pytest.mark.parametrize("limit", [1, 7, 1000])
def test_size_limited_ranges_cover_backlog_without_overlap(log, limit):
    chunks = [OFFSETS[start : start + limit] for start in range(0, len(OFFSETS), limit)]
    expected = [
        (i, "t", 0, chunk[0], chunk[-1] + 1, len(chunk))
        for i, chunk in enumerate(chunks)
    ]
    assert collect_sorted_rows(split_offset_ranges(log, limit)) == expected


def test_two_stage_reduce_matches_single_stage(spark):
    df = create_df(
        spark,
        [(offset % 3, offset, offset) for offset in OFFSETS],
        "key INT, total BIGINT, lowest BIGINT",
    )

    def reduce(input_df):
        return reduce_by_key(input_df, ["key"], total=F.sum, lowest=F.min)

    partials_df = reduce(df.filter("total < 50")).union(
        reduce(df.filter("total >= 50"))
    )
    assert collect_sorted_rows(reduce(partials_df)) == collect_sorted_rows(reduce(df))


def test_skewed_join_matches_int_and_bigint_keys(spark):
    left_df = create_df(spark, [(1,), (2,), (None,)], "key INT")
    right_df = create_df(
        spark, [(1, "found"), (2**32 + 2, "too wide")], "key BIGINT, note STRING"
    )
    assert collect_sorted_rows(join_skewed(left_df, right_df, ["key"], "left")) == [
        (None, None),
        (1, "found"),
        (2, None),
    ]


def test_window_length_need_not_be_multiple_of_step(spark):
    schema = "topic STRING, batch_id BIGINT, word STRING, cnt BIGINT"
    counts_df = create_df(spark, [("t", 4, "a", 1), ("t", 5, "a", 10)], schema)
    windows_df = compute_sliding_window_counts(
        counts_df, interval=5, length=15, step=10
    ).select(F.unix_seconds("window_start"), "cnt")
    assert collect_sorted_rows(windows_df) == [(10, 1), (20, 11)]
    with pytest.raises(ValueError, match="multiples"):
        compute_sliding_window_counts(counts_df, interval=10, length=15, step=10)


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_offset_serialization_round_trips(spark, layout):
    offsets = [
        ("G", "t.2", 0, 0),
        ("g", "t", 10, 5 * 10**9),
        ("g\n", "t2", 999_999_999, 10**18 - 1),
    ]
    offsets_df = create_df(
        spark,
        offsets,
        "group_id STRING, topic STRING, partition_id INT, next_offset BIGINT",
    )
    entries_df = offsets_df.select(
        layout.offset_key(), F.col("next_offset").cast("string")
    ).toDF("store_key", "store_value")
    valid_df, invalid_df = split_offsets(entries_df, layout)
    assert (collect_sorted_rows(valid_df), collect_sorted_rows(invalid_df)) == (
        offsets,
        [],
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(501, 500)]
    roots_df = graphs.connected_components(
        create_df(spark, edges, "node INT, root INT"), lambda df: materialize(df, "e")
    )
    assert collect_sorted_rows(roots_df) == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
    ]


def test_chunking_adjacency_list_of_high_degree_word_preserves_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "NEIGHBOURS_PER_ROW", 3)
    messages_df = create_df(
        spark, [message(i, f"hub w{i}") for i in range(20)], MESSAGE_SCHEMA
    )
    scores = {
        word: score
        for word, _, score in collect_sorted_rows(
            graphs.rank_words(graphs.compute_cooccurrence_weights(messages_df), 1)
        )
    }
    assert scores.pop("hub") == pytest.approx(0.15 + 0.85 * 20)
    assert list(scores.values()) == pytest.approx([0.15 + 0.85 / 20] * 20)

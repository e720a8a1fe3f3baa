"""Tests for benchmark leak detection and the Hamming index, checked against brute-force references."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wordweir.llm.decontamination import (
    SimHashConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    join_similar_fingerprints,
)
from wordweir.llm.tables import SCHEMAS
from wordweir.session import default_settings, scratch

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def find_reference_leaks(texts, items):
    item_bags = {item_id: Counter(extract_shingles(text)) for item_id, text in items}
    items_per_shingle = Counter(
        shingle for bag in item_bags.values() for shingle in bag
    )

    def total_weight(bag):
        return sum(
            count * max(9 - max(items_per_shingle[shingle], 1).bit_length(), 1)
            for shingle, count in bag.items()
        )

    leaks = []
    for doc_id, text in texts:
        shingles = extract_shingles(text)
        for item_id, bag in (
            (item_id, bag)
            for item_id, bag in item_bags.items()
            if bag.keys() & set(shingles)
        ):
            windows = [
                Counter(shingles[start : start + bag.total()])
                for start in range(len(shingles))
            ]
            scores = [
                total_weight(window & bag) / total_weight(window | bag)
                for window in windows
            ]
            if max(scores) >= 0.8:
                start = scores.index(max(scores))
                leaks.append(
                    (doc_id, item_id, start, windows[start].total() + 4, max(scores))
                )
    return sorted(leaks)


def test_leaks_match_brute_force_window_search(spark):
    rng = Random(15)
    template = "Answer the following question with a single letter from the list."
    items = [generate_text(rng, size) for size in (5, 14, 30, 70)] + [
        f"{template} {generate_text(rng, 20)}" for _ in range(9)
    ]
    items.append("la " * 12 + generate_text(rng, 6))
    long_item_words = items[3].split()
    passages = [
        *items,
        items[2].upper().replace(" ", " |\n"),
        " ".join([*long_item_words[:35], "changed", *long_item_words[36:]]),
        " ".join([*long_item_words[:35], "inserted", *long_item_words[35:]]),
        " ".join(long_item_words[:35]),
        " ".join(reversed(long_item_words)),
        f"{template} {generate_text(rng, 20)}",
        f"{items[1]} {items[2]} {items[1]}",
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 300))} {passage} {generate_text(rng, 40)}"
        for passage in passages
    ]
    # Cover leaks on both sides of a segment boundary, and documents that end partway through an item.
    texts += [
        f"{generate_text(rng, prefix_length)} {items[3]}"
        for prefix_length in (0, 131, 132, 133)
    ] + [" ".join(long_item_words[:66]), items[0]]
    texts = list(enumerate(texts + [generate_text(rng, 200) for _ in range(20)]))
    expected = find_reference_leaks(texts, list(enumerate(items)))
    assert len(expected) == 25 and sum(leak[-1] < 1 for leak in expected) == 3
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, texts),
                create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
            )
        )
        == expected
    )


def test_hamming_index_finds_each_pair_within_radius_exactly_once(spark):
    rng = Random(16)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), k))
        for item in items
        for k in range(18)
    ]
    # Worst case: the differing bits are spread evenly across all blocks.
    windows += [item ^ sum(1 << bit * 64 // 14 for bit in range(14)) for item in items]

    def create_fingerprint_df(fingerprints, column_names):
        rows = (
            (index, 1, bits - (bits >> 63 << 64))
            for index, bits in enumerate(fingerprints)
        )
        return create_df(
            spark, rows, "{} INT, size INT, {} BIGINT".format(*column_names)
        )

    with scratch(spark, "index") as materialize:
        dfs = create_fingerprint_df(
            windows, ["window", "fingerprint"]
        ), create_fingerprint_df(items, ["item", "item_print"])
        pairs = collect_sorted_rows(
            join_similar_fingerprints(*dfs, SimHashConfig(), materialize).select(
                "window", "item"
            )
        )
    assert pairs == [
        (w, i)
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
        if (a ^ b).bit_count() <= 14
    ]


def test_drops_only_contaminated_edge_case_rows_with_broadcast_disabled(
    spark, monkeypatch
):
    rng = Random(17)
    short_item = generate_text(rng, 25)
    long_item = generate_text(rng, 1500)
    items = [
        (None, short_item),
        (1, long_item),
        (1, long_item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    contaminated = [
        (None, short_item),
        (-21, f"{short_item} and more"),
        (5, f"{generate_text(rng, 3000)} {long_item}"),
    ] * 2
    monkeypatch.setattr("wordweir.llm.decontamination.NARROW_ROWS", -1)
    monkeypatch.setattr("wordweir.llm.tables.NARROW_ROWS", -1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        benchmark_df = with_conflicting_columns(
            create_df(spark, items, BENCHMARK_SCHEMA)
        )
        clean_rows = collect_sorted_rows(
            drop_contaminated(
                documents(spark, edge_case_texts() + contaminated), benchmark_df
            )
        )
    assert clean_rows == collect_sorted_rows(documents(spark, edge_case_texts()))


@pytest.mark.parametrize(
    ("texts", "items", "expected"),
    [
        ([], [(7, "a b c d e")], []),
        ([(1, "a b c d e")], [], [(1, False, 0, None, None)]),
        (
            [(1, "a b c d e")],
            [(8, "a b c d e"), (7, "A b c d e!")],
            [(1, True, 2, 7, 1.0)],
        ),
    ],
    ids=["no documents", "no items", "a tie"],
)
def test_flag_contaminated_returns_one_row_per_document(spark, texts, items, expected):
    assert (
        collect_sorted_rows(
            flag_contaminated(
                documents(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
            )
        )
        == expected
    )

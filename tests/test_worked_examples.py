"""Tests that check reports on small datasets against hand-computed results."""

import math

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    at,
    batch_id_at,
    message,
    collect_sorted_rows,
)
from wordweir import maintenance
from wordweir.plans.catalog import QUERIES
from wordweir.schemas import TABLE_SCHEMAS
from wordweir.sinks.tables import TableSet
from wordweir.sources.tables import read_stores, read_table

# Partition 0 has a duplicate message and a gap at offsets 12 and 13.
LOG = [
    message(10, "a b", 0),
    *[message(11, "a", 10)] * 2,
    message(14, "a c c", 60),
    message(15, "d", 70),
]
ROWS = {
    "message_log": LOG,
    "kv_entries": [
        ("in-hole:t:0", "12"),
        ("expired:t:0", "3"),
        ("broken:t:0", "x"),
        ("wordcount:t:0", "5"),
    ],
    "tree_nodes": [
        ("/consumers", None),
        ("/consumers/ahead/offsets/t/0", "99"),
        ("/consumers/ahead/offsets/t/5", "1"),
    ],
    "subscriptions": [
        ("in-hole", "t", "key", None, at(0)),
        ("ahead", "t", "path", None, at(0)),
        ("broken", "t", "key", None, at(0)),
        ("oldest", "t", "key", "smallest", at(30)),
        ("newest", "t", "path", None, at(30)),
    ],
    "offset_commits": [
        (1, "key", "g", "t", 0, 10, 12, at(15)),
        (2, "key", "g", "t", 0, 11, 12, at(16)),
        (3, "key", "g", "t", 0, 11, 13, at(17)),
        (4, "key", "g", "t", 0, 15, 16, at(75)),
        (4, "key", "g", "t", 0, 15, 16, at(75)),
    ],
}
EXPECTED = {
    "resume_all_groups": [
        ("ahead", "t", 0, "stored", 99, 0, 99),
        ("broken", "t", 0, "invalid", None, 0, None),
        ("in-hole", "t", 0, "stored", 12, 2, 16),
        ("newest", "t", 0, "latest", 12, 2, 16),
        ("oldest", "t", 0, "earliest", 10, 4, 16),
    ],
    "consumer_lag": [
        ("key", "expired", "t", 0, 3, 16, 4, at(0), "expired"),
        ("key", "in-hole", "t", 0, 12, 16, 2, at(60), "ok"),
        ("path", "ahead", "t", 0, 99, 16, 0, None, "ahead"),
        ("path", "ahead", "t", 5, 1, None, 0, None, "no_messages"),
    ],
    # A group without a valid offset blocks truncation. Of the three such groups, the first by name is reported.
    "safe_truncation_points": [("t", 0, 10, "broken", 0, 4)],
    # Offset 14 was missed, 10 and 15 were read once, and 11 was read three times.
    "delivery_audit": [("g", "t", 0, 1, 2, 1, 2)],
    "replay_overcount": [("g", "a", 2)],
    "commit_rewinds_and_skips": [
        (2, "key", "g", "t", 0, 12, 11, "rewind", 1),
        (3, "key", "g", "t", 0, 12, 11, "rewind", 1),
        (4, "key", "g", "t", 0, 13, 15, "skip", 2),
    ],
    "trending_words": [
        ("t", at(0), 1, "a", 2, 0),
        ("t", at(0), 2, "b", 1, 0),
        ("t", at(60), 1, "c", 2, 0),
        ("t", at(60), 2, "d", 1, 0),
    ],
    # The four messages are 7, 6, 1 and 0 batches old.
    "smoothed_topic_rates": [
        ("t", 4, batch_id_at(70, 10), pytest.approx(0.2 * (0.8**7 + 0.8**6 + 0.8 + 1)))
    ],
    "job_move_log": [
        ("key", "expired", "t", 0, 3, 0, 10),
        ("key", "in-hole", "t", 0, 12, 2, 14),
        ("path", "ahead", "t", 0, 99, 4, None),
        ("path", "ahead", "t", 5, 1, 0, None),
    ],
}


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == EXPECTED[name]


def test_vocabulary_forecast_fits_square_root_growth(spark, tmp_path):
    # After 1, 4, 9 and 16 words, the vocabulary size is 1, 2, 3 and 4.
    log = [message(n, f"w{n} " * (2 * n + 1), 10 * n) for n in range(4)]
    (forecast,) = QUERIES["vocabulary_forecast"](
        spark, write_tables(tmp_path, {"message_log": log})
    ).collect()
    assert forecast[1:] == pytest.approx((16, 4, 0.5, math.sqrt(160)))


def test_migrate_log_is_idempotent_and_remaps_stored_offsets(spark, folder, location):
    for _ in range(2):
        maintenance.migrate_log(
            read_table(spark, folder, "message_log"),
            *read_stores(spark, folder),
            location,
        )
    tables = TableSet(spark, location)
    expected_log = [
        (*msg._replace(msg_offset=offset), msg.msg_offset)
        for offset, msg in enumerate(sorted(set(LOG)))
    ]
    assert (
        collect_sorted_rows(tables.read(maintenance.MIGRATED_LOG_TABLE)) == expected_log
    )
    remapped_offsets = {"in-hole:t:0": "2", "expired:t:0": "0"}
    assert collect_sorted_rows(tables.read(maintenance.FLAT_STORE_TABLE)) == sorted(
        (dict(ROWS["kv_entries"]) | remapped_offsets).items()
    )
    assert [
        value
        for _, value in collect_sorted_rows(tables.read(maintenance.TREE_STORE_TABLE))
    ] == [None, "4", "0"]

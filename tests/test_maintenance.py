"""Tests for the tables written by the batch maintenance jobs."""

import pytest

from tests.support import at, create_df, message, collect_sorted_rows
from wordweir import jobs, maintenance
from wordweir.functions.keys import KEY_LAYOUT, PATH_LAYOUT
from wordweir.schemas import MESSAGE_SCHEMA, STORE_ENTRY_SCHEMA, SUBSCRIPTION_SCHEMA
from wordweir.sinks.tables import TableSet

LOG = [message(10, "a b", 0), message(12, "a", 60), message(13, "a c", 70)]
OFFSETS_PATH = "/consumers/g/offsets/t"


@pytest.fixture
def store_of(spark):
    return lambda entries: create_df(spark, entries.items(), STORE_ENTRY_SCHEMA)


@pytest.fixture
def written(spark, location):
    return TableSet(spark, location).read


def test_backfill_overwrites_previous_output(spark, location, written):
    maintenance.backfill_counts(create_df(spark, LOG, MESSAGE_SCHEMA), location)
    maintenance.backfill_counts(create_df(spark, LOG[:1] * 2, MESSAGE_SCHEMA), location)
    assert collect_sorted_rows(written(maintenance.TOPIC_TOTALS_TABLE)) == [
        ("t", "a", 1),
        ("t", "b", 1),
    ]


def test_malformed_flat_offsets_are_quarantined_and_other_keys_ignored(
    store_of, location, written
):
    flat_df = store_of(
        {
            "g:t:1": "05",
            "g:t:07": "1",
            "g:t:2": "",
            "wordcount:a:1": "x",
            "a:b": "x",
            "a:b:c:1": "x",
        }
    )
    assert collect_sorted_rows(
        maintenance.export_offsets(flat_df, KEY_LAYOUT, location)
    ) == [("g", "t", 1, 5)]
    assert collect_sorted_rows(written(maintenance.QUARANTINE_TABLE)) == [
        ("g:t:07", "1", "bad_partition"),
        ("g:t:2", "", "bad_offset"),
    ]


def test_null_offset_nodes_are_quarantined_and_other_nodes_ignored(
    store_of, location, written
):
    tree_df = store_of(
        {OFFSETS_PATH: None, f"{OFFSETS_PATH}/0": None, f"{OFFSETS_PATH}/0/child": "x"}
    )
    assert (
        collect_sorted_rows(maintenance.export_offsets(tree_df, PATH_LAYOUT, location))
        == []
    )
    assert collect_sorted_rows(written(maintenance.QUARANTINE_TABLE)) == [
        (f"{OFFSETS_PATH}/0", None, "no_value")
    ]


def test_malformed_counters_are_quarantined(store_of, location, written):
    flat_df = store_of({"wordcount:": "2", "wordcount:b": "2.5", "g:t:0": "x"})
    assert collect_sorted_rows(maintenance.export_counters(flat_df, location)) == [
        ("", 2)
    ]
    assert collect_sorted_rows(written(maintenance.QUARANTINE_TABLE)) == [
        ("wordcount:b", "2.5", "bad_counter")
    ]


def test_migration_preserves_existing_entries_and_is_idempotent(
    store_of, location, written
):
    tree_df = store_of({f"{OFFSETS_PATH}/0": "5", f"{OFFSETS_PATH}/1": "06"})
    flat_entries = {"g:t:0": "4", "other": "x"}
    maintenance.migrate_offsets(tree_df, store_of(flat_entries), location)
    rerun_df = maintenance.migrate_offsets(
        tree_df, written(maintenance.FLAT_STORE_TABLE), location
    )
    assert collect_sorted_rows(rerun_df.select("store_key", "outcome")) == [
        ("g:t:0", "conflict"),
        ("g:t:1", "same"),
    ]
    assert dict(
        collect_sorted_rows(written(maintenance.FLAT_STORE_TABLE))
    ) == flat_entries | {"g:t:1": "6"}


def test_reset_offsets_updates_both_stores_and_preserves_other_entries(
    spark, store_of, location, written
):
    subscriptions_df = create_df(
        spark,
        [("f", "t", "key", None, at(0)), ("g", "t", "path", None, at(0))],
        SUBSCRIPTION_SCHEMA,
    )
    flat_df = store_of({"f:t:0": "x", "g:t:0": "1"})
    tree_df = store_of({"/consumers": "kept"})
    maintenance.reset_offsets(
        subscriptions_df,
        create_df(spark, LOG, MESSAGE_SCHEMA),
        flat_df,
        tree_df,
        at(60),
        location,
    )
    assert dict(collect_sorted_rows(written(maintenance.FLAT_STORE_TABLE))) == {
        "f:t:0": "12",
        "g:t:0": "1",
    }
    ancestor_nodes = dict.fromkeys(
        ["/consumers/g", "/consumers/g/offsets", OFFSETS_PATH]
    )
    assert dict(collect_sorted_rows(written(maintenance.TREE_STORE_TABLE))) == {
        "/consumers": "kept",
        **ancestor_nodes,
        f"{OFFSETS_PATH}/0": "12",
    }


def test_reprocessing_after_rewind_restores_counters(
    spark, inbox, store_of, location, written
):
    initial_entries = {
        "g:t:0": "14",
        "wordcount:a": "103",
        "wordcount:b": "1",
        "wordcount:c": "1",
        "other": "x",
    }
    rewound_entries = initial_entries | {
        "g:t:0": "12",
        "wordcount:a": "101",
        "wordcount:c": "0",
    }
    log_df = create_df(spark, LOG, MESSAGE_SCHEMA)
    maintenance.rewind_counters(
        log_df, store_of(initial_entries), "g", "t", at(60), location
    )
    assert maintenance.rewind_counters(
        log_df, written(maintenance.FLAT_STORE_TABLE), "g", "t", at(60), location
    ).isEmpty()
    store_df = written(maintenance.FLAT_STORE_TABLE)
    assert dict(collect_sorted_rows(store_df)) == rewound_entries

    inbox.deliver(*LOG)
    job = jobs.count_durably(
        spark,
        inbox.source,
        group="g",
        topics=["t"],
        store_location=f"{location}/job",
        stored=store_df,
    )
    assert dict(collect_sorted_rows(job.entries())) == initial_entries

"""Tests for per-batch running totals and their reports. Each delivery is processed by a restarted job."""

from collections import Counter
from queue import Queue
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import batch_id_at, message, collect_sorted_rows, word_counts
from wordweir.session import alongside
from wordweir.streaming.keyed_state import PythonState
from wordweir.streaming.outputs import BATCH_LOAD
from wordweir.streaming.totals import ALERTS, LEADERBOARDS, SNAPSHOTS, RunningTotals

BASE_BATCH_ID = batch_id_at(0, 10)


@pytest.fixture
def deliver(spark, inbox, location):
    def run_new_job(messages, *reports, show=None):
        inbox.deliver(*messages)
        job = RunningTotals(
            spark, f"{location}/saved", location, reports=reports, show=show
        )
        job.run(inbox.stream())
        return job

    return run_new_job


def collect_with_relative_batch_ids(df):
    return collect_sorted_rows(
        df.withColumn("batch_id", F.col("batch_id") - BASE_BATCH_ID)
    )


def test_late_message_updates_changes_snapshots_and_leaderboards_from_its_batch_onward(
    deliver,
):
    # Deliver batches 0 and 1 in order, then more data for batch 1 along with a batch 3 that has no words.
    for messages in (
        [message(0, "a b", 0)],
        [message(2, "a", 10)],
        [message(3, "a", 15), message(4, " ", 30)],
    ):
        job = deliver(messages, SNAPSHOTS, LEADERBOARDS)
    later_rows = [
        row for batch in (1, 3) for row in ((batch, 1, "a", 3), (batch, 2, "b", 1))
    ]
    assert collect_with_relative_batch_ids(job.read(LEADERBOARDS)) == [
        (0, 1, "a", 1),
        (0, 2, "b", 1),
        *later_rows,
    ]

    for messages in (
        [message(1, "b b", 5), message(2, "a", 10)],
        [message(5, "c", 40)],
    ):
        job = deliver(messages, SNAPSHOTS, LEADERBOARDS)
    expected_changes = [
        (0, "a", 1, None, 1),
        (0, "b", 3, None, 3),
        (1, "a", 2, 1, 3),
        (4, "c", 1, None, 1),
    ]
    assert collect_with_relative_batch_ids(job.changes()) == expected_changes
    later_rows = [(batch, word, 3) for batch in (1, 3, 4) for word in "ab"]
    assert collect_with_relative_batch_ids(job.read(SNAPSHOTS)) == [
        (0, "a", 1),
        (0, "b", 3),
        *later_rows,
        (4, "c", 1),
    ]


def test_incremental_leaderboards_match_full_recompute(deliver):
    rng = Random(1)
    words = [f"w{rank}" for rank in range(30)]
    messages = [
        message(n, " ".join(rng.choices(words, k=3)), rng.uniform(0, 80))
        for n in range(150)
    ]
    on_time = sorted(messages[5:], key=lambda msg: msg.arrived_at)
    for delivery in (on_time[:70], on_time[70:], messages[:5]):
        job = deliver(delivery, LEADERBOARDS)
    expected = []
    for batch in range(8):
        totals = word_counts(
            msg
            for msg in messages
            if msg.arrived_at.timestamp() // 10 <= BASE_BATCH_ID + batch
        )
        leaderboard = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[
            :10
        ]
        expected += [(batch, rank, *entry) for rank, entry in enumerate(leaderboard, 1)]
    assert collect_with_relative_batch_ids(job.read(LEADERBOARDS)) == expected


def test_multi_batch_file_produces_totals_and_preview_per_batch(deliver):
    previews = []
    job = deliver(
        [message(0, "a b", 0), message(1, "b", 10), message(2, None, 50)],
        show=previews.append,
    )
    leaderboards = {
        BASE_BATCH_ID: "'a'=1 'b'=1",
        BASE_BATCH_ID + 1: "'b'=2 'a'=1",
        BASE_BATCH_ID + 5: "'b'=2 'a'=1",
    }
    assert previews == [
        f"totals after batch {batch}: {leaderboard}"
        for batch, leaderboard in leaderboards.items()
    ]
    totals = [
        collect_sorted_rows(job.totals_after(BASE_BATCH_ID + batch))
        for batch in (-1, 0, 3)
    ]
    assert totals == [[], [("a", 1), ("b", 1)], [("a", 1), ("b", 2)]]


def test_incremental_reader_sees_each_alert_once_with_corrections_flagged(deliver):
    burst = message(1, "a " * 101, 10)
    alert_counts = Counter()
    last_version = 0
    runs = (
        [message(0, "a " * 9), burst],
        [burst, message(2, "other", 0), message(3, "a", 20)],
        [message(4, "a", 5)],
    )
    for messages in runs:
        job = deliver(messages, ALERTS)
        new_alerts_df = job.tables.snapshot().read_since(
            ALERTS.table, job.tables.snapshot(last_version)
        )
        alert_counts.update(
            collect_with_relative_batch_ids(new_alerts_df.drop("topic", "version"))
        )
        last_version = job.tables.version()
    corrections = [("a", 10, 0, 10, True), ("a", 100, 1, 111, True)]
    assert alert_counts == Counter(
        [("a", 10, 1, 110, False), ("a", 100, 1, 110, False), *corrections]
    )
    assert collect_with_relative_batch_ids(job.read(ALERTS)) == corrections


def test_python_state_resumes_after_restart_and_preserves_idle_keys(
    spark, inbox, location
):
    def append_word_total(_topic, rows, previous_state):
        return (f"{previous_state[0] if previous_state else ''}>{rows.words.sum()}",)

    schemas = {"key_schema": "topic STRING", "state_schema": "trail STRING"}
    for messages in (
        [message(0, "a b"), message(0, "a", topic="idle")],
        [message(0, "a b"), message(1, "a b c")],
    ):
        inbox.deliver(*messages)
        job = PythonState(
            spark,
            f"{location}/saved",
            location,
            BATCH_LOAD,
            rule=append_word_total,
            **schemas,
        )
        job.run(inbox.stream())
    assert collect_sorted_rows(job.result()) == [("idle", ">1"), ("t", ">2>3")]


def test_live_totals_are_emitted_without_waiting_for_next_trigger(
    spark, inbox, location
):
    day_seconds, previews = 86_400, Queue()
    inbox.deliver(message(0, "a b a"))
    job = RunningTotals(
        spark, f"{location}/saved", location, interval=day_seconds, show=previews.put
    )
    with alongside(spark, lambda: job.run(inbox.stream(), live=True)):
        try:
            assert (
                previews.get(timeout=120)
                == f"totals after batch {batch_id_at(0, day_seconds)}: 'a'=2 'b'=1"
            )
        finally:
            for query in spark.streams.active:
                query.stop()

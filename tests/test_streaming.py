"""Test how stateful jobs handle late data, duplicates and restarts. Each delivery uses a new job instance."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import at, batch_id_at, create_df, message, collect_sorted_rows
from wordweir.functions.keys import KEY_LAYOUT
from wordweir.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA, SUBSCRIPTION_SCHEMA
from wordweir.sinks.tables import Table
from wordweir.streaming.batch_counts import SlidingCounts
from wordweir.streaming.consumers import CommitApplier
from wordweir.streaming.deadlines import CommitDeadlineMonitor, union_event_streams
from wordweir.streaming.expiry import ExpiringTotals
from wordweir.streaming.keyed_state import KeyedState, UpdateRule
from wordweir.streaming.latest import LatestValues
from wordweir.streaming.outputs import (
    RANGES,
    RECORDS,
    FanOut,
    Output,
    build_event_time_outputs,
)
from wordweir.streaming.retries import RetryFreeCounts
from wordweir.streaming.versions import VersionedCounters

BASE_BATCH_ID = batch_id_at(0, 10)
# Batches 0 and 1 in order, then more of batch 1 with batch 3, then a late message for batch 0, then batch 4.
INPUT_BATCHES = [
    [message(0, "a b", 0)],
    [message(2, "a", 10)],
    [message(3, "a", 15), message(4, " ", 30)],
    [message(1, "b b", 5), message(2, "a", 10)],
    [message(5, "c", 40)],
]


@pytest.fixture
def deliver(spark):
    def process_with_new_job(make_job, *messages):
        job = make_job()
        job.process(job.narrow(create_df(spark, messages, MESSAGE_SCHEMA)))
        return job

    return process_with_new_job


def test_backlog_is_revised_once_despite_interruption(spark, inbox, location):
    revisions = []

    class ExpiringTotalsSpy(ExpiringTotals):
        def revise(self, sums, batches, transaction):
            revisions.append(batches.start - BASE_BATCH_ID)
            super().revise(sums, batches, transaction)

    for messages in INPUT_BATCHES:
        inbox.deliver(*messages)
    interrupted_job = ExpiringTotalsSpy(spark, location, idle_batches=4)
    interrupted_job.after_commit.append(
        lambda transaction: 1 / (len(INPUT_BATCHES) - transaction.version)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        interrupted_job.run(inbox.stream())
    job = ExpiringTotalsSpy(spark, location, idle_batches=4)
    job.run(inbox.stream())
    assert len(revisions) == 2
    expected_sessions = [
        ("a", BASE_BATCH_ID, BASE_BATCH_ID + 1, 3, False),
        ("b", BASE_BATCH_ID, BASE_BATCH_ID, 3, True),
        ("c", BASE_BATCH_ID + 4, BASE_BATCH_ID + 4, 1, False),
    ]
    assert collect_sorted_rows(job.result()) == expected_sessions


def test_open_windows_survive_restart(spark, location, deliver):
    make_job = partial(SlidingCounts, spark, location, length=20, step=10)
    deliver(make_job, message(0, "a", 9))
    job = deliver(make_job, message(1, "a", 10))
    assert collect_sorted_rows(job.result().select("window_start", "cnt")) == [
        (at(-10), 1),
        (at(0), 2),
        (at(10), 1),
    ]


def test_idle_sessions_are_evicted_and_late_message_can_merge_them(
    spark, location, deliver
):
    make_job = partial(ExpiringTotals, spark, location, idle_batches=6)
    deliver(make_job, message(0, "a b", 0))
    job = deliver(make_job, message(2, "a", 70))
    assert collect_sorted_rows(job.tables.read(job.LIVE)) == [
        ("a", BASE_BATCH_ID + 7, BASE_BATCH_ID + 7, 1)
    ]
    job = deliver(make_job, message(1, "a", 10))
    assert collect_sorted_rows(job.result()) == [
        ("a", BASE_BATCH_ID, BASE_BATCH_ID + 7, 3, False),
        ("b", BASE_BATCH_ID, BASE_BATCH_ID, 1, True),
    ]


@pytest.mark.parametrize("batches_per_fold", [1, 100])
def test_custom_update_rule_receives_complete_batches_in_order(
    spark, location, deliver, monkeypatch, batches_per_fold
):
    def append_sum(key, _batch, values, prev_state):
        batch_sum = F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: acc + value
        )
        return F.struct(
            F.concat(
                F.coalesce(prev_state["trail"], key),
                F.lit(">"),
                batch_sum.cast("string"),
            )
        )

    monkeypatch.setattr(
        "wordweir.streaming.keyed_state.BATCHES_PER_FOLD", batches_per_fold
    )
    rule = UpdateRule(F.length, "BIGINT", F.sum, append_sum, "trail STRING")
    make_job = partial(KeyedState, spark, location, rule)
    deliver(
        make_job,
        message(0, "x", 0, key="k"),
        message(1, "xxxxx", 0, key="idle"),
        message(2, "x", 0),
    )
    job = deliver(make_job, message(5, "xxx", 20, key="k"))
    assert collect_sorted_rows(job.result()) == [("idle", "idle>5"), ("k", "k>1>3")]
    job = deliver(make_job, message(3, "xx", 10, key="k"), message(6, "x", 25, key="k"))
    assert collect_sorted_rows(job.result()) == [("idle", "idle>5"), ("k", "k>1>2>4")]
    job = deliver(make_job, message(7, "x", 29, key="k"), message(8, "x", 30, key="k"))
    assert collect_sorted_rows(job.result()) == [("idle", "idle>5"), ("k", "k>1>2>5>1")]


def test_late_message_can_reclassify_original_as_retry(spark, location, deliver):
    make_job = partial(RetryFreeCounts, spark, location, gap=30)
    job = deliver(
        make_job,
        message(0, "a", 0, sent=0),
        message(2, "a", 60, sent=0),
        message(3, "a"),
        message(4, "a"),
    )
    assert collect_sorted_rows(job.result()) == [("t", "a", 4, 0)]
    assert collect_sorted_rows(
        deliver(make_job, message(1, "a", 30, sent=0)).result()
    ) == [("t", "a", 3, 2)]


def test_older_message_does_not_overwrite_newer_value_or_tombstone(
    spark, location, deliver
):
    make_job = partial(LatestValues, spark, location)
    deliver(make_job, message(5, None, 9, key="gone"), message(6, "", 9, key="kept"))
    job = deliver(
        make_job, message(1, "old", 1, key="gone"), message(2, "old", 1, key="kept")
    )
    assert collect_sorted_rows(job.result().select("msg_key", "msg_value")) == [
        ("kept", "")
    ]


def test_late_messages_go_to_side_output_regardless_of_other_producer_clocks(
    spark, location, deliver
):
    counts_output, late_output = build_event_time_outputs(lateness=120)
    make_job = partial(FanOut, spark, location, [counts_output, late_output])
    deliver(make_job, message(0, "ahead", 0, sent=86_400))
    job = deliver(
        make_job, message(1, "a", 119.999999, sent=59), message(2, "a", 120, sent=59)
    )
    assert collect_sorted_rows(job.read(counts_output)) == [
        ("t", at(0), "a", 1, 1),
        ("t", at(86_400), "ahead", 1, 0),
    ]
    assert collect_sorted_rows(job.read(late_output).select("msg_offset")) == [(2,)]


def test_fan_out_commits_nothing_if_one_output_fails(spark, location, deliver):
    failing_output = Output(Table("broken", "n INT"), lambda messages_df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliver(
            partial(FanOut, spark, location, [RECORDS, failing_output, RANGES]),
            message(0, "a"),
        )
    for _ in range(2):
        job = deliver(
            partial(FanOut, spark, location, [RECORDS, RANGES]), message(0, "a")
        )
    assert (
        job.read(RECORDS).count(),
        job.read(RANGES).first().messages,
        job.tables.version(),
    ) == (1, 1, 1)


def test_as_of_accepts_only_retained_timestamps_after_compaction(
    spark, location, deliver
):
    make_job = partial(VersionedCounters, spark, location, 10)
    job = deliver(make_job, *(message(offset, "a", 10 * offset) for offset in range(6)))
    assert collect_sorted_rows(job.as_of([at(10)])) == [(at(10), "a", 1)]
    job.compact([at(20), at(40)])
    job = deliver(make_job, message(9, "a", 25))
    assert [
        count for *_, count in collect_sorted_rows(job.as_of([at(20), at(40), at(50)]))
    ] == [2, 5, 6]
    job.compact([at(20)])
    for timestamp, expected_error in (
        (at(10), "not retained"),
        (at(30), "not retained"),
        (at(55), "inside a version"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            job.as_of([timestamp])


def test_highest_commit_id_wins_even_with_lower_offset(spark, location):
    job = CommitApplier(spark, location, KEY_LAYOUT)
    for commit_id, offset in ((9, 5), (3, 80), (9, 5)):
        job.process(
            job.narrow(
                create_df(
                    spark,
                    [(commit_id, "key", "g", "t", 0, 0, offset, at(0))],
                    COMMIT_SCHEMA,
                )
            )
        )
    assert collect_sorted_rows(job.entries()) == [("g:t:0", "5")]


def test_late_arriving_commit_clears_missed_deadline(spark, location):
    job = CommitDeadlineMonitor(
        spark,
        location,
        create_df(spark, [("g", "t", "key", None, at(0))], SUBSCRIPTION_SCHEMA),
        deadline=60,
    )

    def process_and_get_missed(messages, commits):
        job.process(
            union_event_streams(
                create_df(spark, messages, MESSAGE_SCHEMA),
                create_df(spark, commits, COMMIT_SCHEMA),
            )
        )
        return [missed for *_, missed in collect_sorted_rows(job.result())]

    assert process_and_get_missed(
        [message(0, "", 0), message(1, "", 299), message(2, "", 900)], []
    ) == [1, 1, 1]
    assert process_and_get_missed([], [(1, "key", "g", "t", 0, 0, 9, at(359))]) == [
        1,
        0,
        1,
    ]
    assert process_and_get_missed([message(3, "", 419)], []) == [1, 0, 0, 1]

"""Tests that the cost of a trigger scales with its input, regardless of how much data was processed before."""

import re

import pytest

from tests.support import at, create_df, message, collect_sorted_rows
from wordweir.plans.running import WORDS_PER_SENDER
from wordweir.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA, SUBSCRIPTION_SCHEMA
from wordweir.streaming.consumers import Relay
from wordweir.streaming.deadlines import (
    DEADLINE_MISSES_TABLE,
    CommitDeadlineMonitor,
    union_event_streams,
)
from wordweir.streaming.keyed_state import KeyedState
from wordweir.streaming.retries import RetryFreeCounts
from wordweir.streaming.totals import ALERTS, LEADERBOARDS, RunningTotals

# Each message has a unique word, sender and send timestamp.
HISTORY = [
    message(n, f"w{n} the", n / 100, key=f"k{n}", sent=n / 100) for n in range(20_000)
]


@pytest.fixture
def shuffled_rows(spark, tmp_path_factory):
    """Return a function that runs an action and counts the shuffle records written, using Spark's event log."""

    def count_shuffle_records(action):
        sc = spark.sparkContext._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "trial",
            sc.applicationAttemptId(),
            spark._jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return sum(
            map(
                int,
                re.findall(
                    r'"Shuffle Records Written":(\d+)', (log_dir / "trial").read_text()
                ),
            )
        )

    return count_shuffle_records


@pytest.mark.parametrize(
    "make_job",
    [
        lambda spark, path: RunningTotals(
            spark, f"{path}/saved", path, per_topic=True, reports=[LEADERBOARDS, ALERTS]
        ),
        lambda spark, path: KeyedState(spark, path, WORDS_PER_SENDER),
        lambda spark, path: RetryFreeCounts(spark, path, gap=30),
    ],
    ids=["totals", "keyed state", "retries"],
)
def test_single_late_message_shuffles_few_rows(
    spark, inbox, location, shuffled_rows, make_job
):
    inbox.deliver(*HISTORY)
    make_job(spark, location).run(inbox.stream())
    for offset, seconds in ((20_000, 199), (20_001, 181)):
        inbox.deliver(message(offset, "the", seconds, key="k19999", sent=seconds))
        assert (
            0
            < shuffled_rows(lambda: make_job(spark, location).run(inbox.stream()))
            < 500
        )


def test_shuffle_is_linear_for_backlog_with_overlapping_time_ranges(
    spark, inbox, location, shuffled_rows
):
    for index in range(20):
        inbox.deliver(
            *(
                msg._replace(partition_id=index, msg_offset=n)
                for n, msg in enumerate(HISTORY[index::100])
            )
        )
    job = RetryFreeCounts(spark, location, gap=30)
    assert shuffled_rows(lambda: job.run(inbox.stream())) < 5 * 4000
    assert collect_sorted_rows(job.result().filter("word = 'the'")) == [
        ("t", "the", 4000, 0)
    ]


def test_relay_avoids_shuffling_messages_when_batch_has_no_duplicates(
    spark, location, shuffled_rows
):
    job = Relay(spark, location, "g")
    job.process(job.narrow(create_df(spark, HISTORY[:10], MESSAGE_SCHEMA)))
    shuffled_count = shuffled_rows(
        lambda: job.process(job.narrow(create_df(spark, HISTORY, MESSAGE_SCHEMA)))
    )
    assert job.records().count() == len(HISTORY) > 10 * shuffled_count


def test_late_commit_rewrites_only_affected_minutes_of_its_topic(spark, location):
    subscriptions_df = create_df(
        spark, [("g", topic, "key", None, at(0)) for topic in "tu"], SUBSCRIPTION_SCHEMA
    )
    messages = [
        message(minute, "", 60 * minute, topic=topic)
        for minute in range(30)
        for topic in "tu"
    ]
    job = CommitDeadlineMonitor(spark, location, subscriptions_df, deadline=60)
    job.process(
        union_event_streams(
            create_df(spark, messages, MESSAGE_SCHEMA),
            create_df(spark, [], COMMIT_SCHEMA),
        )
    )
    previous_snapshot = job.tables.snapshot()
    commits = [
        (1, "key", "g", "t", 0, 0, 9, at(330)),
        (2, "key", "g", "u", 0, 0, 9, at(-86_400)),
    ]
    job.process(
        union_event_streams(
            create_df(spark, [], MESSAGE_SCHEMA),
            create_df(spark, commits, COMMIT_SCHEMA),
        )
    )
    rewritten_rows = collect_sorted_rows(
        job.tables.snapshot()
        .read_since(DEADLINE_MISSES_TABLE, previous_snapshot)
        .select("topic", "minute", "missed")
    )
    first_minute = at(0).timestamp() // 60
    assert rewritten_rows == [
        ("t", first_minute + 4, 1),
        ("t", first_minute + 5, 0),
        ("t", first_minute + 6, 0),
    ]
    assert job.result().count() == 60

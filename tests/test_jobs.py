"""End-to-end job tests covering restarts, crashes, late-arriving messages and malformed stores."""

import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, batch_id_at, create_df, message, collect_sorted_rows
from wordweir import jobs
from wordweir.errors import IncompatibleLocationError, MalformedStoreError
from wordweir.functions.keys import KEY_LAYOUT, PATH_LAYOUT
from wordweir.operators.offsets import split_offsets
from wordweir.operators.positions import compute_consumer_lag, only_listed
from wordweir.schemas import MESSAGE_SCHEMA, STORE_ENTRY_SCHEMA
from wordweir.sinks.tables import TableSet
from wordweir.streaming.consumers import DurableCounters, Relay
from wordweir.streaming.totals import RunningTotals

GROUP = {"group": "g", "topics": ["t"]}
FIRST_MESSAGES = message(0, "a b a"), message(0, "b c", partition=1)
SECOND_MESSAGES = message(1, "a  d ", 20), message(1, "c", 20, partition=1)


def create_store_df(spark, entries):
    return create_df(spark, entries.items(), STORE_ENTRY_SCHEMA)


def crash(_transaction):
    raise RuntimeError("crash")


def test_batch_counts_are_not_cumulative_and_show_at_most_ten_words(
    spark, inbox, location
):
    output_lines = []
    job_kwargs = GROUP | {
        "output": location,
        "subscribed_at": at(0),
        "show": output_lines.append,
    }
    inbox.deliver(*FIRST_MESSAGES, message(9, "too early", -1, partition=2))
    jobs.run_batch_counts(spark, inbox.source, **job_kwargs)
    inbox.deliver(FIRST_MESSAGES[0], message(1, "a b c d e f g h i j k k", 5))
    counts = collect_sorted_rows(
        jobs.run_batch_counts(spark, inbox.source, **job_kwargs).result()
    )

    first_batch_id = batch_id_at(0, 5)
    assert counts[:4] == [
        (first_batch_id, "a", 2),
        (first_batch_id, "b", 2),
        (first_batch_id, "c", 1),
        (first_batch_id + 1, "a", 1),
    ]
    assert len(counts) == 14
    assert output_lines[0] == f"batch {first_batch_id}: 'a'=2 'b'=2 'c'=1"
    assert (
        output_lines[1].startswith(f"batch {first_batch_id + 1}: 'k'=2 'a'=1")
        and output_lines[1].count("=") == 10
    )


def test_displayed_counts_are_correct_when_batches_span_files(spark, inbox, location):
    output_lines = []
    first_batch_id = batch_id_at(0, 5)
    initial_messages = message(0, "a a a b"), message(1, "c", 5), message(2, "d", 10)
    for messages in (initial_messages, (message(3, "a b b", 4), message(4, "d", 11))):
        inbox.deliver(*messages)
        jobs.run_batch_counts(
            spark,
            inbox.source,
            **GROUP,
            output=location,
            subscribed_at=at(0),
            show=output_lines.append,
        )
    expected_counts = [
        (0, "'a'=3 'b'=1"),
        (1, "'c'=1"),
        (2, "'d'=1"),
        (0, "'a'=4 'b'=3"),
        (2, "'d'=2"),
    ]
    assert output_lines == [
        f"batch {first_batch_id + batch_index}: {counts}"
        for batch_index, counts in expected_counts
    ]


@pytest.mark.parametrize("running", [False, True])
def test_committed_offsets_show_zero_lag_and_let_another_count_job_resume(
    spark, inbox, location, running
):
    def run_count_job(name, store_df):
        job_kwargs = GROUP | {
            "output": f"{location}/{name}",
            "stored": store_df,
            "subscribed_at": at(0),
            "show": None,
        }
        if running:
            return jobs.run_cumulative_counts(
                spark, inbox.source, checkpoint=f"{location}/{name}-saved", **job_kwargs
            )
        return jobs.run_batch_counts(spark, inbox.source, **job_kwargs)

    inbox.deliver(*FIRST_MESSAGES)
    job = run_count_job(
        "first", create_store_df(spark, {"/consumers/g/offsets/t/7": "0099"})
    )
    store_df = (job.intake if running else job).offsets.entries()
    lag_df = compute_consumer_lag(
        split_offsets(store_df, PATH_LAYOUT)[0],
        create_df(spark, FIRST_MESSAGES, MESSAGE_SCHEMA),
    )
    assert collect_sorted_rows(
        lag_df.select("partition_id", "next_offset", "pending")
    ) == [(0, 1, 0), (1, 1, 0), (7, 99, 0)]
    inbox.deliver(*SECOND_MESSAGES)
    assert collect_sorted_rows(
        run_count_job("successor", store_df).result().select("word", "cnt")
    ) == [("", 1), ("a", 1), ("c", 1), ("d", 1)]


def test_new_group_persists_subscription_time(spark, inbox, location):
    inbox.deliver(*FIRST_MESSAGES)
    assert (
        collect_sorted_rows(
            jobs.run_batch_counts(
                spark, inbox.source, **GROUP, output=location
            ).result()
        )
        == []
    )
    inbox.deliver(message(1, "meanwhile", time.time() - at(0).timestamp()))
    counts_df = jobs.run_batch_counts(
        spark, inbox.source, **GROUP, output=location
    ).result()
    assert collect_sorted_rows(counts_df.drop("batch_id")) == [("meanwhile", 1)]


def test_running_totals_resume_after_restart_and_retain_unchanged_words(
    spark, inbox, location
):
    output_lines = []
    job_kwargs = GROUP | {
        "checkpoint": f"{location}/saved",
        "output": location,
        "subscribed_at": at(0),
    }
    inbox.deliver(*FIRST_MESSAGES)
    inbox.deliver()
    stopped_job = jobs.run_cumulative_counts(
        spark, inbox.source, **job_kwargs, show=output_lines.append
    )
    assert collect_sorted_rows(stopped_job.saved_totals()) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]

    inbox.deliver(*SECOND_MESSAGES, *FIRST_MESSAGES)
    restarted_job = jobs.run_cumulative_counts(
        spark, inbox.source, **job_kwargs, show=output_lines.append
    )
    assert collect_sorted_rows(restarted_job.result()) == [
        ("", 1),
        ("a", 3),
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]
    assert output_lines == [
        f"totals after batch {batch_id_at(0, 10)}: 'a'=2 'b'=2 'c'=1",
        f"totals after batch {batch_id_at(20, 10)}: 'a'=3 'b'=2 'c'=2 ''=1 'd'=1",
    ]


def test_new_checkpoint_resets_running_totals(spark, inbox, location):
    inbox.deliver(*FIRST_MESSAGES, *SECOND_MESSAGES)
    for name, subscribed_at in (("old", at(0)), ("new", at(20))):
        job_kwargs = GROUP | {
            "checkpoint": f"{location}/{name}",
            "output": location,
            "subscribed_at": subscribed_at,
        }
        job = jobs.run_cumulative_counts(spark, inbox.source, **job_kwargs)
    assert collect_sorted_rows(job.result()) == [("", 1), ("a", 1), ("c", 1), ("d", 1)]


@pytest.mark.parametrize("moment", ["before_commit", "after_commit"])
def test_running_totals_recover_from_ingestion_crash(spark, inbox, location, moment):
    inbox.deliver(*FIRST_MESSAGES)
    failing_job = RunningTotals(spark, f"{location}/saved", location)
    getattr(failing_job.intake, moment).append(crash)
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_job.run(inbox.stream())
    restarted_job = RunningTotals(spark, f"{location}/saved", location)
    restarted_job.run(inbox.stream())
    assert collect_sorted_rows(restarted_job.result()) == [("a", 2), ("b", 2), ("c", 1)]


def test_running_totals_recover_from_crash_after_state_update(spark, inbox, location):
    inbox.deliver(*FIRST_MESSAGES)
    with pytest.raises(StreamingQueryException, match="crash"):
        RunningTotals(spark, f"{location}/saved", location, show=crash).run(
            inbox.stream()
        )
    inbox.deliver(*SECOND_MESSAGES)
    restarted_job = RunningTotals(spark, f"{location}/saved", location)
    restarted_job.run(inbox.stream())
    assert collect_sorted_rows(restarted_job.result()) == [
        ("", 1),
        ("a", 3),
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]


def test_live_job_processes_new_messages_until_stopped(spark, inbox, location):
    output_ready = threading.Semaphore(0)
    job = RunningTotals(
        spark,
        f"{location}/saved",
        location,
        interval=1,
        show=lambda _: output_ready.release(),
    )
    job_thread = threading.Thread(
        target=job.run, args=[inbox.stream()], kwargs={"live": True}
    )
    job_thread.start()
    try:
        for messages in (FIRST_MESSAGES, SECOND_MESSAGES):
            inbox.deliver(*messages)
            assert output_ready.acquire(timeout=120)
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        spark.streams.active[0].stop()
        job_thread.join(120)
    assert spark.streams.active == []
    assert collect_sorted_rows(job.result()) == [
        ("", 1),
        ("a", 3),
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]


def test_relay_resumes_and_preserves_offsets_of_idle_partitions_and_other_groups(
    spark, inbox, location
):
    initial_entries = {"g:t:0": "1", "g:t:7": "0099", "g:t2:0": "x", "h:t:0": "5"}
    job_kwargs = GROUP | {
        "output": location,
        "layout": KEY_LAYOUT,
        "stored": create_store_df(spark, initial_entries),
    }
    inbox.deliver(message(0, "consumed"), message(1, None), message(4, "b"))
    jobs.relay(spark, inbox.source, **job_kwargs)
    inbox.deliver(
        message(2, "straggler"),
        message(4, "b"),
        message(3, "new partition", partition=1),
    )
    job = jobs.relay(spark, inbox.source, **job_kwargs)

    records = collect_sorted_rows(job.records().drop("batch_id", "topic"))
    assert records == [
        (0, 1, None),
        (0, 2, "straggler"),
        (0, 4, "b"),
        (1, 3, "new partition"),
    ]
    assert dict(collect_sorted_rows(job.entries())) == initial_entries | {
        "g:t:0": "5",
        "g:t:1": "4",
    }
    version = job.tables.version()
    assert jobs.relay(spark, inbox.source, **job_kwargs).tables.version() == version


def test_failed_relay_commits_no_offsets_and_retry_writes_no_duplicates(
    spark, inbox, location
):
    inbox.deliver(*FIRST_MESSAGES)
    job = Relay(spark, location, "g", layout=PATH_LAYOUT)
    job.before_commit.append(crash)
    with pytest.raises(StreamingQueryException, match="crash"):
        job.consume(inbox.source)
    assert (collect_sorted_rows(job.entries()), collect_sorted_rows(job.records())) == (
        [],
        [],
    ) and not Path(job.output_folder).exists()

    job.before_commit.clear()
    job.consume(inbox.source)
    assert collect_sorted_rows(job.offsets.positions()) == [("t", 0, 1), ("t", 1, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(job.output_folder).select("msg_value")
    ) == [("a b a",), ("b c",)]


def test_zero_padded_partition_key_is_used_unless_shorter_key_exists(
    spark, inbox, location
):
    initial_entries = {"g:t:07": "1", "g:t:007": "0", "g:t:0": "1", "g:t:00": "9"}
    inbox.deliver(
        *(
            message(offset, f"w{offset}", partition=partition_id)
            for partition_id in (0, 7)
            for offset in (0, 1)
        )
    )
    job = jobs.count_durably(
        spark,
        inbox.source,
        **GROUP,
        store_location=location,
        stored=create_store_df(spark, initial_entries),
    )
    assert dict(collect_sorted_rows(job.entries())) == initial_entries | {
        "g:t:0": "2",
        "g:t:7": "2",
        "wordcount:w1": "2",
    }


@pytest.mark.parametrize(
    ("layout", "key", "value"),
    [
        (KEY_LAYOUT, "g:t:0", "12 "),
        (KEY_LAYOUT, "g:t:x", "12"),
        (KEY_LAYOUT, "g:t:0:1", "12"),
        (PATH_LAYOUT, "/consumers/g/offsets/t/0", "-1"),
    ],
)
def test_malformed_offset_fails_job_before_writing_output(
    spark, inbox, location, layout, key, value
):
    inbox.deliver(*FIRST_MESSAGES)
    with pytest.raises(MalformedStoreError, match=key):
        jobs.relay(
            spark,
            inbox.source,
            **GROUP,
            output=location,
            layout=layout,
            stored=create_store_df(spark, {key: value}),
        )
    assert TableSet(spark, location).version() == 0


def test_malformed_start_position_fails_only_when_its_partition_is_read(spark):
    positions_df = create_df(
        spark,
        [("t", 0, 0), ("t", 1, None)],
        "topic STRING, partition_id INT, next_offset BIGINT",
    )
    assert (
        only_listed(
            create_df(spark, FIRST_MESSAGES[:1], MESSAGE_SCHEMA), positions_df
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="malformed start position for t partition 1"):
        only_listed(
            create_df(spark, FIRST_MESSAGES, MESSAGE_SCHEMA), positions_df
        ).count()


def test_malformed_counter_fails_only_when_incremented(spark, inbox, location):
    job_kwargs = GROUP | {
        "store_location": location,
        "stored": create_store_df(spark, {"wordcount:d": "1.5"}),
    }
    inbox.deliver(*FIRST_MESSAGES)
    job = jobs.count_durably(spark, inbox.source, **job_kwargs)
    entries_before = collect_sorted_rows(job.entries())
    inbox.deliver(*SECOND_MESSAGES)
    with pytest.raises(
        StreamingQueryException, match="malformed counters: 'wordcount:d'"
    ):
        jobs.count_durably(spark, inbox.source, **job_kwargs)
    assert collect_sorted_rows(job.entries()) == entries_before


@pytest.mark.parametrize("moment", ["before_commit", "after_commit"])
def test_counters_and_offsets_commit_atomically_despite_crash(
    spark, inbox, location, moment
):
    expected_entries = {
        "g:t:0": "1",
        "g:t:1": "1",
        "wordcount:a": "2",
        "wordcount:b": "2",
        "wordcount:c": "1",
    }
    inbox.deliver(*FIRST_MESSAGES)
    failing_job = DurableCounters(spark, location, "g")
    getattr(failing_job, moment).append(crash)
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_job.consume(inbox.source)
    assert dict(collect_sorted_rows(failing_job.entries())) == (
        expected_entries if moment == "after_commit" else {}
    )

    restarted_job = jobs.count_durably(
        spark, inbox.source, group="g", topics=None, store_location=location
    )
    assert dict(collect_sorted_rows(restarted_job.entries())) == expected_entries
    assert restarted_job.tables.version() == 1


@pytest.mark.parametrize("in_order", [True, False])
def test_lost_checkpoint_does_not_cause_double_counting(
    spark, inbox, location, in_order
):
    source = replace(inbox.source, in_order=in_order)
    job = DurableCounters(spark, location, "g")
    inbox.deliver(*FIRST_MESSAGES)
    job.run(job.offsets.resume(source), reader="lost")
    inbox.deliver(*SECOND_MESSAGES)
    job.consume(source)
    assert [value for _, value in collect_sorted_rows(job.entries("wordcount:"))] == [
        "1",
        "3",
        "2",
        "2",
        "1",
    ]


def test_positions_merge_initial_and_committed_offsets(spark, inbox, location):
    inbox.deliver(message(8, "a"), message(-9, "a", partition=2))
    job = Relay(spark, location, "g", ["t"])
    job.consume(inbox.source, create_store_df(spark, {"g:t:0": "3", "g:t:1": "4"}))
    assert collect_sorted_rows(job.offsets.positions()) == [
        ("t", 0, 9),
        ("t", 1, 4),
        ("t", 2, -8),
    ]


def test_job_resumes_in_new_location_from_store_entries(spark, inbox, location):
    inbox.deliver(*FIRST_MESSAGES)
    store_df = jobs.count_durably(
        spark, inbox.source, **GROUP, store_location=f"{location}/old"
    ).entries()
    inbox.deliver(*SECOND_MESSAGES)
    resumed_job = jobs.count_durably(
        spark, inbox.source, **GROUP, store_location=f"{location}/new", stored=store_df
    )
    assert [
        value for _, value in collect_sorted_rows(resumed_job.entries("wordcount:"))
    ] == ["1", "3", "2", "2", "1"]


def test_empty_batch_skips_commit_but_batch_without_words_advances_offsets(
    spark, inbox, location
):
    job = DurableCounters(spark, location, "g")
    inbox.deliver()
    job.consume(inbox.source)
    assert job.tables.version() == 0
    inbox.deliver(message(5, " "), message(6, None))
    job.consume(inbox.source)
    assert (
        collect_sorted_rows(job.entries()),
        collect_sorted_rows(job.partition_counts()),
    ) == ([("g:t:0", "7")], [])


def test_restarted_archive_appends_only_new_messages(spark, inbox, location):
    inbox.deliver(*FIRST_MESSAGES, message(0, "other topic", topic="t2"))
    jobs.archive(spark, inbox.source, topics=["t"], output=location)
    inbox.deliver(*FIRST_MESSAGES, *SECOND_MESSAGES)
    archived_df = jobs.archive(spark, inbox.source, topics=["t"], output=location)
    assert collect_sorted_rows(archived_df) == sorted(
        msg[:-1] for msg in (*FIRST_MESSAGES, *SECOND_MESSAGES)
    )


def test_newly_added_topic_is_read_from_earliest_offset(spark, inbox, location):
    inbox.deliver(message(0, "a"), message(0, "a", topic="u"))
    jobs.count_durably(
        spark, inbox.source, group="g", topics=["t"], store_location=location
    )
    job = jobs.count_durably(
        spark, inbox.source, group="g", topics=["t", "u"], store_location=location
    )
    assert dict(collect_sorted_rows(job.entries())) == {
        "g:t:0": "1",
        "g:u:0": "1",
        "wordcount:a": "2",
    }


def test_rejects_location_reuse_with_different_job_group_or_interval(
    spark, inbox, location
):
    inbox.deliver(*FIRST_MESSAGES)
    Relay(spark, location, "g").consume(inbox.source)
    incompatible_jobs = (
        DurableCounters(spark, location, "g"),
        Relay(spark, location, "h"),
        Relay(spark, location, "g", interval=9),
    )
    for job in incompatible_jobs:
        with pytest.raises(
            IncompatibleLocationError, match=r"belongs to Relay\(interval=5, group='g'"
        ):
            job.consume(inbox.source)


def test_rejects_group_name_matching_counter_key_prefix(spark, location):
    with pytest.raises(ValueError, match="word counters"):
        DurableCounters(spark, location, "wordcount")

"""Test the write volume, shuffle volume and per-task data size of iterative and stateful jobs."""

import json
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import batch_id_at, create_df, message, collect_sorted_rows
from wordweir.operators import graphs, running, themes
from wordweir.schemas import MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA
from wordweir.session import default_settings
from wordweir.streaming import stateful, totals

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
# 1,000 distinct words, each occurring four times in each of three batches.
BACKLOG = [message(n, f"w{n % 1000:03d} " * 4, n // 1000 * 10) for n in range(3000)]
BASE_BATCH_ID = batch_id_at(0, 10)


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a function that runs an action and reads its task metrics from the Spark event log."""

    def collect_metrics(action):
        sc = spark.sparkContext._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "trial",
            sc.applicationAttemptId(),
            spark._jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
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
        events = map(json.loads, (log_dir / "trial").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


def generate_lines(subjects, words, length):
    rng = Random(3)
    return [
        " ".join(f"{subject}{rng.randrange(words)}" for _ in range(length)) + " the"
        for subject in subjects
    ]


def create_messages_df(spark, lines):
    return create_df(
        spark,
        [message(offset, line) for offset, line in enumerate(lines)],
        MESSAGE_SCHEMA,
    ).coalesce(1)


def test_fit_themes_writes_each_message_once_and_releases_cache(spark, task_metrics):
    messages_df = create_messages_df(
        spark, generate_lines(["sea", "sky"] * 1000, words=10, length=8)
    )
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    tasks = task_metrics(lambda: themes.fit_themes(messages_df, themes=2))
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) == 2000 + 22
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_fit_themes_matches_python_reference_across_blocks_and_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr("wordweir.operators.blocks.BLOCK_VOCABULARY", 55)
    monkeypatch.setattr(themes, "PASSES_PER_CHECKPOINT", 2)
    lines = generate_lines(["sea", "sky"] * 60, words=30, length=5)
    messages_df = create_messages_df(spark, lines)
    bags_of_words = [Counter([*line.split(), None]) for line in lines]
    words = [None, *sorted(set().union(*bags_of_words) - {None})]
    counts = np.array([[bag[word] for word in words] for bag in bags_of_words])
    posteriors = np.eye(2)[
        [
            initial_theme
            for _, initial_theme in collect_sorted_rows(
                messages_df.select("msg_offset", F.pmod(F.hash(*MESSAGE_ID_COLUMNS), 2))
            )
        ]
    ]

    def compute_log_scores(doc_counts, theme_counts):
        return doc_counts @ np.log(theme_counts + 0.1) - 6 * np.log(
            theme_counts[1:].sum(axis=0) + 0.1 * len(words)
        )

    log_likelihoods = [-math.inf]
    while len(log_likelihoods) < 3 or 0 < (
        gain := log_likelihoods[-1] - log_likelihoods[-2]
    ):
        if len(log_likelihoods) > 3 and gain < min(
            1e-3, log_likelihoods[-2] - log_likelihoods[-3]
        ):
            break
        weights = np.exp(
            [
                compute_log_scores(
                    doc_counts, counts.T @ posteriors - np.outer(doc_counts, posterior)
                )
                for doc_counts, posterior in zip(counts, posteriors)
            ]
        )
        posteriors = weights / weights.sum(axis=1, keepdims=True)
        log_likelihoods.append(np.log(weights.sum(axis=1)).mean() / 6)

    with default_settings(spark, SMALL_BATCH_CONF):
        model = themes.fit_themes(messages_df, themes=2)
        assignments = collect_sorted_rows(
            themes.assign_themes(messages_df, model).select("msg_offset", "theme")
        )
    assert collect_sorted_rows(model) == [
        (word, pytest.approx(list(theme_counts)))
        for word, theme_counts in zip(words, counts.T @ posteriors)
    ]
    assert assignments == list(
        enumerate(
            compute_log_scores(doc_counts, counts.T @ posteriors).argmax()
            for doc_counts in counts
        )
    )


def test_messages_without_words_have_no_themes(spark):
    messages_df = create_messages_df(spark, [None, "", "  "])
    assert (
        collect_sorted_rows(
            themes.describe_themes(
                themes.assign_themes(messages_df, themes.fit_themes(messages_df, 2))
            )
        )
        == []
    )


def test_rank_words_iterations_do_not_shuffle_edges(spark, task_metrics):
    weights_df = graphs.compute_cooccurrence_weights(
        create_messages_df(spark, generate_lines(["w"] * 1000, words=300, length=100))
    )

    def measure_shuffle_bytes(iterations):
        tasks = task_metrics(lambda: graphs.rank_words(weights_df, iterations))
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0 < measure_shuffle_bytes(3) - measure_shuffle_bytes(1) < weights_df.count()
        )


def test_rank_words_matches_python_reference_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("wordweir.operators.blocks.BLOCK_VOCABULARY", 40)
    weights_df = graphs.compute_cooccurrence_weights(
        create_messages_df(spark, generate_lines(["w"] * 20, words=60, length=5))
    )
    edges = collect_sorted_rows(weights_df)
    weighted_degrees = Counter()
    for word, _, weight in edges:
        weighted_degrees[word] += weight
    scores = dict.fromkeys(weighted_degrees, 1.0)
    for _ in range(3):
        prev_scores, scores = scores, dict.fromkeys(weighted_degrees, 0.15)
        for word, neighbour, weight in edges:
            scores[neighbour] += (
                0.85 * prev_scores[word] * weight / weighted_degrees[word]
            )
    expected = [
        (word, weighted_degrees[word], pytest.approx(scores[word]))
        for word in sorted(scores)
    ]
    assert collect_sorted_rows(graphs.rank_words(weights_df, 3)) == expected


def test_large_trigger_is_split_into_bounded_tasks(spark, inbox, location, monkeypatch):
    monkeypatch.setattr(totals, "COUNTS_PER_TASK", 200)
    job = totals.RunningTotals(
        spark, f"{location}/saved", location, reports=[totals.LEADERBOARDS]
    )
    for partition in range(2):
        inbox.deliver(*(msg._replace(partition_id=partition) for msg in BACKLOG))
        job.run(inbox.stream())
    written_df = spark.read.parquet(*job.tables.snapshot().folders(totals.CHANGES))
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                written_df.groupBy("_metadata.file_path").count()
            )
        )
        < 300
    )
    expected_leaderboards = [
        (BASE_BATCH_ID + batch, n + 1, f"w{n:03d}", 8 * (batch + 1))
        for batch in range(3)
        for n in range(10)
    ]
    assert collect_sorted_rows(job.read(totals.LEADERBOARDS)) == expected_leaderboards


def test_partial_batch_counts_alert_once_per_threshold_without_hash_aggregate(
    spark, capsys
):
    partial_counts = [(None, 112), (1, 4), (1, 4), (2, 1), (2, 50), (2, 50), (4, 2)]
    schema = "topic STRING, word STRING, batch_id BIGINT, cnt BIGINT"
    changes_df = running.compute_total_changes(
        create_df(
            spark,
            [("t", "a", *partial_count) for partial_count in partial_counts],
            schema,
        )
    )
    alerts_df = running.find_threshold_crossings(changes_df)
    assert collect_sorted_rows(changes_df) == [
        ("t", 1, "a", 8, 1, 9),
        ("t", 2, "a", 101, 9, 110),
        ("t", 4, "a", 2, 110, 112),
    ]
    assert collect_sorted_rows(alerts_df) == [
        ("t", "a", 10, 2, 110),
        ("t", "a", 100, 2, 110),
    ]
    alerts_df.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_state_store_count_scales_with_initial_backlog_and_survives_restart(
    spark, inbox, location, monkeypatch
):
    monkeypatch.setattr(stateful, "ROWS_PER_STORE", 300)
    for messages in (BACKLOG, [message(3000, "w000", 30)]):
        inbox.deliver(*messages)
        job = totals.RunningTotals(spark, f"{location}/saved", location)
        job.run(inbox.stream())
    store_sizes_df = (
        spark.read.format("statestore")
        .load(f"{location}/saved/state")
        .groupBy("partition_id")
        .count()
    )
    assert max(key_count for _, key_count in collect_sorted_rows(store_sizes_df)) < 150
    expected_changes = [
        (BASE_BATCH_ID, 4, None, 4),
        (BASE_BATCH_ID + 1, 4, 4, 8),
        (BASE_BATCH_ID + 2, 4, 8, 12),
        (BASE_BATCH_ID + 3, 1, 12, 13),
    ]
    assert (
        collect_sorted_rows(job.changes().filter("word = 'w000'").drop("word"))
        == expected_changes
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"

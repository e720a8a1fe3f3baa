"""Test physical plan properties that only matter on large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.support import batch_id_at, create_df, message, collect_sorted_rows
from wordweir import maintenance
from wordweir.operators.keyed import join_skewed
from wordweir.plans.catalog import QUERIES, get_query_sql
from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.session import default_settings
from wordweir.streaming.outputs import (
    PARTITION_COUNTS,
    drain_to_output,
    get_partition_counts,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "consumer_lag_history",
        "log_integrity",
        "partition_skew",
        "rate_limited_catch_up",
    ],
)
def test_offset_reports_prune_message_value_column(spark, sample_dir, plan_of, name):
    assert "msg_value" not in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["store_prefix_scan", "replay_overcount", "consumer_lag", "consumer_lag_history"],
)
def test_prefix_range_and_time_lookups_use_equi_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("tokenize_messages", 1), ("word_count_per_message", 1), ("reduce_word_stats", 2)],
)
def test_values_are_tokenized_once_without_extra_shuffles(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (plan.count("split("), plan.count(") Exchange")) == (1, shuffles)


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["trending_words"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("join", "is_split"),
    [
        (join_skewed, True),
        (lambda left_df, right_df, keys: left_df.join(right_df, keys), False),
    ],
)
def test_aqe_splits_hot_key_between_aggregations_only_with_join_skewed(
    spark, plan_of, join, is_split
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, skew_join_conf):
        skewed_df = spark.range(0, 50_000, 1, 4).withColumn(
            "key", F.least("id", F.lit(100))
        )
        key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
        result_df = (
            join(skewed_df, key_counts_df, ["key"])
            .groupBy("key")
            .agg(F.max("id"), F.max("size"))
        )
        assert sorted(result_df.collect())[-2:] == [(99, 99, 1), (100, 49_999, 49_900)]
    assert ("skew=true" in plan_of(result_df)) == is_split


@pytest.mark.parametrize(
    "name",
    [
        "replay_overcount",
        "resume_all_groups",
        "counter_rewind",
        "job_relay_key_offsets",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("wordweir.session.BROADCAST_ROW_BYTES", -1)
    monkeypatch.setattr("wordweir.operators.commits.BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_backfill_topic_filter_is_pushed_down(spark, location, plan_of):
    maintenance.backfill_counts(
        create_df(
            spark, [message(0, "a a"), message(0, "b", topic="u")], MESSAGE_SCHEMA
        ),
        location,
    )
    totals_df = maintenance.read_topic_totals(spark, location, "t")
    assert "EqualTo(topic,t)" in plan_of(totals_df)
    assert collect_sorted_rows(totals_df) == [("a", 2)]


def test_partition_counts_filter_is_pushed_down_across_triggers(
    inbox, location, plan_of
):
    inbox.deliver(message(0, "a b"), message(0, "other", partition=1))
    inbox.deliver(message(1, "a", 4), message(2, "later", 5))
    counts_df = get_partition_counts(
        drain_to_output(inbox.stream(), PARTITION_COUNTS, location),
        batch_id_at(0, 5),
        "t",
        0,
    )
    assert "EqualTo(partition_id,0)" in plan_of(counts_df)
    assert collect_sorted_rows(counts_df) == [("a", 2), ("b", 1)]

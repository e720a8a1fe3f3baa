"""Test transactional output tables and the helpers that store intermediate data."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from wordweir import session
from wordweir.errors import ConcurrentCommitError
from wordweir.operators.keyed import make_reducer
from wordweir.session import (
    SHARED_FOLDER_SETTING,
    alongside,
    broadcast_if_small,
    cached,
    default_settings,
    new_work_path,
)
from wordweir.sinks import tables as sink
from wordweir.sinks.tables import Table, TableSet

SCHEMA = "tick BIGINT, cnt BIGINT"
SUMS_TABLE = Table("sums", SCHEMA, merge=make_reducer(["tick"], cnt=F.sum))
REPORT_TABLE = Table("report", SCHEMA)
SHARED_TABLE = Table("shared", SCHEMA, partition_by=("tick",), shared=True)


@pytest.fixture
def tables(spark, location):
    return TableSet(spark, location)


def test_writes_become_visible_atomically_on_commit(spark, tables):
    transaction = tables.begin()
    transaction.append(SUMS_TABLE, create_df(spark, [(1, 1)], SCHEMA))
    transaction.append(REPORT_TABLE, create_df(spark, [(2, 2)], SCHEMA))
    transaction.notes["done"] = True
    assert collect_sorted_rows(transaction.read(SUMS_TABLE)) == [(1, 1)]
    assert (
        collect_sorted_rows(tables.read(SUMS_TABLE)),
        collect_sorted_rows(tables.read(REPORT_TABLE)),
        tables.snapshot().notes,
    ) == ([], [], {})

    transaction.commit()
    snapshot = TableSet(spark, tables.location).snapshot()
    assert (
        collect_sorted_rows(snapshot.read(SUMS_TABLE)),
        collect_sorted_rows(snapshot.read(REPORT_TABLE)),
    ) == ([(1, 1)], [(2, 2)])
    assert snapshot.notes == {"done": True}


def test_overwrite_keeps_earlier_snapshots_readable(spark, tables):
    tables.publish({SUMS_TABLE: create_df(spark, [(1, 1)], SCHEMA)})
    tables.publish({SUMS_TABLE: create_df(spark, [(2, 2)], SCHEMA)})
    assert collect_sorted_rows(tables.read(SUMS_TABLE)) == [(2, 2)]
    assert collect_sorted_rows(tables.snapshot(1).read(SUMS_TABLE)) == [(1, 1)]


def test_conflicting_concurrent_commit_is_rejected(spark, tables):
    stale_transaction = tables.begin()
    stale_transaction.append(SUMS_TABLE, create_df(spark, [(1, 1)], SCHEMA))
    tables.publish({SUMS_TABLE: create_df(spark, [(2, 2)], SCHEMA)})
    with pytest.raises(ConcurrentCommitError):
        stale_transaction.commit()
    assert collect_sorted_rows(tables.read(SUMS_TABLE)) == [(2, 2)]


def test_stale_folders_include_replaced_and_abandoned_but_not_pending_writes(
    spark, tables
):
    df = create_df(spark, [(1, 1)], SCHEMA)
    abandoned = tables.begin()
    abandoned.append(SUMS_TABLE, df)
    replaced = tables.publish({SUMS_TABLE: df})
    tables.publish({SUMS_TABLE: df})
    tables.begin().append(SUMS_TABLE, df)

    def get_basenames(folders):
        return {Path(folder).name for folder in folders}

    assert get_basenames(tables.stale_folders(keep=2)) == get_basenames(
        abandoned.folders(SUMS_TABLE)
    )
    assert get_basenames(tables.stale_folders(keep=1)) == get_basenames(
        abandoned.folders(SUMS_TABLE) + replaced.folders(SUMS_TABLE)
    )


def test_finds_latest_version_for_any_commit_count(spark, tables):
    for version in range(20):
        assert TableSet(spark, tables.location).version() == version
        tables.publish({})


def test_compaction_bounds_folder_count_per_snapshot(spark, tables, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_EVERY", 3)
    rows = [(i % 2, i) for i in range(10)]
    for row in rows:
        transaction = tables.begin()
        for table in (SUMS_TABLE, REPORT_TABLE, SHARED_TABLE):
            transaction.append(table, create_df(spark, [row], SCHEMA))
        transaction.commit()
    assert collect_sorted_rows(tables.read(SUMS_TABLE)) == [(0, 20), (1, 25)]
    assert (
        collect_sorted_rows(tables.read(REPORT_TABLE))
        == collect_sorted_rows(tables.read(SHARED_TABLE))
        == sorted(rows)
    )
    assert [
        len(tables.snapshot().folders(table))
        for table in (SUMS_TABLE, REPORT_TABLE, SHARED_TABLE)
    ] == [2, 2, 1]


def test_next_writer_completes_interrupted_move_to_shared_folder(
    spark, tables, monkeypatch
):
    def copy_one_file_and_crash(source, target):
        if target.endswith(".json"):
            return original_move(source, target)
        # An object store moves a file by copying and then deleting it.
        Path(target).parent.mkdir(parents=True)
        shutil.copy(source, target)
        raise OSError("crash")

    original_move = tables.files.move
    rows = [(1, 1), (2, 2), (3, 3)]
    transaction = tables.begin()
    transaction.append(SHARED_TABLE, create_df(spark, rows, SCHEMA))
    monkeypatch.setattr(tables.files, "move", copy_one_file_and_crash)
    with pytest.raises(OSError, match="crash"):
        transaction.commit()
    assert (
        collect_sorted_rows(tables.read(SHARED_TABLE)) == rows
        and spark.read.parquet(tables.shared_folder("shared")).count() == 1
    )
    TableSet(spark, tables.location).begin()
    assert (
        collect_sorted_rows(spark.read.parquet(tables.shared_folder("shared"))) == rows
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with session.scratch(spark, "trial") as materialize:
        file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_partition_values_are_preserved_as_strings(spark, tables):
    table = Table("by_topic", "topic STRING, cnt BIGINT", partition_by=("topic",))
    rows = [("007", 1), ("7", 2), ("a/b=c", 3)]
    snapshot = tables.publish({table: create_df(spark, rows, table.schema)})
    assert collect_sorted_rows(snapshot.read(table)) == rows
    assert Path(snapshot.folders(table)[0], "topic=007").is_dir()


def test_small_cached_df_has_one_partition_and_is_unpersisted_on_exit(spark):
    with cached(spark.range(100).groupBy(F.col("id") % 10).count()) as cached_df:
        assert cached_df.select(F.spark_partition_id()).distinct().count() == 1
    assert not cached_df.is_cached


def test_broadcast_if_small_respects_row_and_byte_limits(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    broadcast_df = broadcast_if_small(df, max_rows=10)
    assert broadcast_df is not df and collect_sorted_rows(
        broadcast_df
    ) == collect_sorted_rows(df)
    wide_df = df.withColumn("text", F.repeat(F.lit("x"), session.BROADCAST_ROW_BYTES))
    assert broadcast_if_small(wide_df) is wide_df


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_work_path(mock_spark, "job")
    mock_spark.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert new_work_path(mock_spark, "job").startswith("hdfs:///shared/wordweir/job-")


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.wordweir.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        assert spark.conf.get("spark.wordweir.trial") == "on"
    assert spark.conf.get("spark.wordweir.trial", None) is None


def test_background_action_error_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass

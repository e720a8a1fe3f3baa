"""Tests for exporting results through custom writers and publishing them to external services."""

import json
import sys
from contextlib import closing, contextmanager
from functools import partial
from hashlib import sha256
from unittest.mock import MagicMock, call

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import create_df, message, collect_sorted_rows
from wordweir import jobs
from wordweir.schemas import MESSAGE_SCHEMA, STORE_ENTRY_SCHEMA
from wordweir.session import default_settings
from wordweir.sinks import services
from wordweir.sinks.export import export_in_order, make_folder_writer
from wordweir.sinks.task_files import TaskFolder


@pytest.fixture
def one_export(spark):
    values = {3: "é\n", 0: "a ", 9: "z", 1: None, 2: ""}
    return create_df(
        spark, [message(*pair) for pair in values.items()], MESSAGE_SCHEMA
    ).withColumn("batch_id", F.lit(7))


def test_multi_chunk_export_is_complete_and_ordered(spark, one_export, tmp_path):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        manifest_rows = collect_sorted_rows(
            export_in_order(one_export, make_folder_writer(spark, f"file://{tmp_path}"))
        )
    content = "a \nnull\n\né\n\nz\n".encode()
    assert manifest_rows == [
        (7, "t", 0, 5, 0, 9, len(content), sha256(content).hexdigest())
    ]
    (path,) = tmp_path.iterdir()
    with path.open("rb") as file:
        chunks = [
            file.read(json.loads(header)["bytes"])
            for header in iter(file.readline, b"")
        ]
    assert (len(chunks), b"".join(chunks)) == (3, content)


def test_writer_is_closed_on_failure(one_export, tmp_path):
    @contextmanager
    def failing_writer():
        try:
            yield lambda export, values: 1 / 0
        finally:
            (tmp_path / "closed").touch()

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        export_in_order(one_export, failing_writer).collect()
    assert (tmp_path / "closed").exists()


def test_task_retry_does_not_duplicate_exports(spark, one_export, tmp_path):
    open_writer = make_folder_writer(spark, str(tmp_path))

    @contextmanager
    def flaky_writer():
        with open_writer() as write:
            yield write
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    assert len(export_in_order(one_export, flaky_writer).collect()) == 1
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "_draft",
        "part",
    ]


def test_task_folder_uses_fully_qualified_path(spark, tmp_path):
    task_folder = TaskFolder(spark, f"{tmp_path}/a b%20")
    assert task_folder.address == f"file:{tmp_path}/a b%20"
    with task_folder.create("name") as stream:
        stream.write(b"content")
    assert (
        (tmp_path / "a b%20" / "name").read_bytes()
        == task_folder.open("name").read()
        == b"content"
    )


def test_replication_catches_up_after_outage_and_sends_only_job_changes(
    spark, inbox, location, monkeypatch
):
    def failing_connect():
        raise ConnectionError("outage")

    def send_from_driver(entries, connect, request):
        if rows := dict(collect_sorted_rows(entries)):
            request(connect(), rows)
        return len(rows)

    stored_df = create_df(
        spark, [("wordcount:a", "40"), ("untouched", "x")], STORE_ENTRY_SCHEMA
    )
    run_job = partial(
        jobs.count_durably,
        spark,
        inbox.source,
        group="g",
        topics=["t"],
        store_location=location,
    )
    inbox.deliver(message(0, "a b"))
    with pytest.raises(StreamingQueryException, match="outage"):
        run_job(stored=stored_df, service=failing_connect)
    inbox.deliver(message(1, "a"))
    monkeypatch.setattr(services, "_send", send_from_driver)
    job = run_job(service=(connect := MagicMock()))
    writer_id = connect().add.call_args.args[0]
    assert connect().mock_calls == [
        call.add(writer_id, {"wordcount:a": 1, "wordcount:b": 1}),
        call.put({"g:t:0": "1"}),
        call.add(writer_id, {"wordcount:a": 2}),
        call.put({"g:t:0": "2"}),
    ]
    assert services.StoreReplicator(job.tables, connect).sync() == 0


def test_redis_counters_are_incremented_by_unpublished_delta_not_overwritten(
    monkeypatch,
):
    monkeypatch.setitem(sys.modules, "redis", redis := MagicMock())
    services.RedisService("redis://host").add("w", {"new": 3, "grown": 5, "retried": 4})
    transaction_fn, *watched_keys = redis.Redis.from_url().transaction.call_args.args
    transaction_fn(pipeline := MagicMock(**{"mget.return_value": [None, b"2", b"4"]}))
    assert watched_keys == [
        "published/w/new",
        "published/w/grown",
        "published/w/retried",
    ]
    assert pipeline.mock_calls == [
        call.mget(watched_keys),
        call.multi(),
        call.incrby("new", 3),
        call.set("published/w/new", 3),
        call.incrby("grown", 3),
        call.set("published/w/grown", 5),
    ]


def test_zookeeper_nodes_are_created_before_they_are_set(monkeypatch):
    monkeypatch.setitem(sys.modules, "kazoo.client", kazoo := MagicMock())
    with closing(services.ZooKeeperService("host:2181")) as connection:
        connection.put({"/a/b": "1"})
    expected = [
        call.start(),
        call.ensure_path("/a/b"),
        call.set("/a/b", b"1"),
        call.stop(),
        call.close(),
    ]
    assert kazoo.KazooClient.return_value.mock_calls == expected

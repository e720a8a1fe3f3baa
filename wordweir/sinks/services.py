"""Publish a job's counters and offsets to an external service that other applications read and write.

Offsets belong to one consumer group and are overwritten. Counters are shared, so they are only incremented. The
service tracks each writer's contribution to a counter, which makes task retries and repeated syncs idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from importlib import import_module
from itertools import chain
from typing import Any, Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.sinks import store
from wordweir.sinks.tables import Snapshot, TableSet


class ServiceConnection(Protocol):
    """A connection to an external service, opened and closed per task."""

    def put(self, entries: Mapping[str, str]) -> None:
        """Upsert the given key-value pairs."""

    def add(self, writer: str, totals: Mapping[str, int]) -> None:
        """Increment each counter by the part of ``writer``'s total that has not been applied yet."""

    def close(self) -> None: ...


ConnectionFactory = Callable[[], ServiceConnection]


class StoreReplicator:
    """Incrementally replicates a job's store writes to an external service.

    Add ``sync`` to a consumer's ``after_commit`` hooks, or call it at any time. The last published commit is
    checkpointed under ``name``, so the next call catches up on changes missed during an outage.
    """

    def __init__(
        self, tables: TableSet, connect: ConnectionFactory, name: str = "main"
    ):
        self.tables = tables
        self.connect = connect
        self._progress = TableSet(tables.spark, f"{tables.location}/mirrors/{name}")

    def sync(self, snapshot: Snapshot | None = None) -> int:
        """Publish the entries changed up to ``snapshot`` (the latest by default) and return the number sent."""
        snapshot = snapshot or self.tables.snapshot()
        if self._progress.version() == 0:
            self._progress.publish({}, version=0, writer=uuid4().hex)
        progress = self._progress.snapshot().notes
        published_snapshot = self.tables.snapshot(progress["version"])
        writer = progress["writer"]
        if snapshot.version <= published_snapshot.version:
            return 0
        totals_df = store.get_changed_rows(
            snapshot, store.INCREMENTS_TABLE, published_snapshot
        ).select("store_key", "added")
        offsets_df = store.get_changed_rows(
            snapshot, store.OFFSETS_TABLE, published_snapshot
        )
        offsets_df = offsets_df.select("store_key", F.col("next_offset").cast("string"))
        # Send counters first, so that a published offset guarantees all counts before it have been applied.
        sent_count = _send(
            totals_df,
            self.connect,
            lambda connection, entries: connection.add(writer, entries),
        )
        sent_count += _send(
            offsets_df,
            self.connect,
            lambda connection, entries: connection.put(entries),
        )
        self._progress.publish({}, version=snapshot.version)
        return sent_count


class RedisService:
    """Redis connection for the flat layout. Requires the ``redis`` package on the executors."""

    def __init__(self, url: str):
        self._client = import_module("redis").Redis.from_url(url)

    def put(self, entries: Mapping[str, str]) -> None:
        self._client.mset(entries)

    def add(self, writer: str, totals: Mapping[str, int]) -> None:
        tracking_keys = [f"published/{writer}/{key}" for key in totals]

        def apply_deltas(pipeline: Any) -> None:
            applied_totals = pipeline.mget(tracking_keys)
            pipeline.multi()
            for tracking_key, applied_total, (key, total) in zip(
                tracking_keys, applied_totals, totals.items()
            ):
                if (delta := total - int(applied_total or 0)) > 0:
                    pipeline.incrby(key, delta)
                    pipeline.set(tracking_key, total)

        self._client.transaction(apply_deltas, *tracking_keys)

    def close(self) -> None:
        self._client.close()


class ZooKeeperService:
    """ZooKeeper connection for the hierarchical layout. Requires the ``kazoo`` package on the executors."""

    def __init__(self, hosts: str):
        self._client = import_module("kazoo.client").KazooClient(hosts=hosts)
        self._client.start()

    def put(self, entries: Mapping[str, str]) -> None:
        for path, value in entries.items():
            self._client.ensure_path(path)
            self._client.set(path, value.encode())

    def add(self, writer: str, totals: Mapping[str, int]) -> None:
        raise ValueError("the hierarchical layout holds no counters")

    def close(self) -> None:
        self._client.stop()
        self._client.close()


def _send(
    entries_df: DataFrame,
    connect: ConnectionFactory,
    send_batch: Callable[[ServiceConnection, dict], None],
) -> int:
    """Send entries one Arrow batch at a time, with one connection per non-empty partition. Return the number sent."""

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(record_batches, None)
        if first_batch is None:
            return
        with closing(connect()) as connection:
            for record_batch in chain([first_batch], record_batches):
                send_batch(connection, dict(zip(*record_batch.to_pydict().values())))
                yield pa.record_batch({"sent": [record_batch.num_rows]})

    return (
        entries_df.mapInArrow(send_partition, "sent BIGINT")
        .agg(F.zeroifnull(F.sum("sent")))
        .first()[0]
    )

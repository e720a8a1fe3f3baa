"""Export message values to a caller-supplied writer in offset order, with a receipt for each export."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wordweir.sinks.task_files import TaskFolder


class ExportKey(NamedTuple):
    """Identifies an export: the messages of one topic partition within one batch."""

    batch_id: int
    topic: str
    partition_id: int


WriteFn = Callable[[ExportKey, Sequence[str | None]], None]
WriterFactory = Callable[[], AbstractContextManager[WriteFn]]

_RECEIPT_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "topic": pa.string(),
        "partition_id": pa.int32(),
        "messages": pa.int64(),
        "first_offset": pa.int64(),
        "last_offset": pa.int64(),
        "byte_count": pa.int64(),
        "digest": pa.string(),
    }
)
_RECEIPT_BATCH_SIZE = 10_000


def encode_lines(values: Sequence[str | None]) -> bytes:
    """Encode values as newline-terminated UTF-8. Nulls are written as ``null`` and nothing is escaped."""
    return "".join(
        [f"{'null' if value is None else value}\n" for value in values]
    ).encode()


def export_in_order(messages_df: DataFrame, open_writer: WriterFactory) -> DataFrame:
    """Write each export and return its receipt: message count, offset range, byte count and SHA-256 of its lines.

    Each task opens one writer and closes it even on failure. The writer receives consecutive slices of an
    export, so the full export never has to fit in memory. Writes happen every time the result is evaluated,
    and a retried task writes its exports again.
    """

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        receipts = []
        with open_writer() as write:
            for export_key, slices in groupby(
                _iter_export_slices(record_batches),
                key=lambda export_slice: export_slice[0],
            ):
                receipts.append(_write_export(export_key, slices, write))
                if len(receipts) == _RECEIPT_BATCH_SIZE:
                    yield pa.record_batch(list(zip(*receipts)), schema=_RECEIPT_SCHEMA)
                    receipts = []
        if receipts:
            yield pa.record_batch(list(zip(*receipts)), schema=_RECEIPT_SCHEMA)

    sorted_df = (
        messages_df.select(*ExportKey._fields, "msg_offset", "msg_value")
        .repartition(*ExportKey._fields)
        .sortWithinPartitions(*ExportKey._fields, "msg_offset")
    )
    return sorted_df.mapInArrow(write_partition, from_arrow_schema(_RECEIPT_SCHEMA))


def _iter_export_slices(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[ExportKey, list[int], list[str | None]]]:
    """Split sorted record batches wherever the export key changes."""
    for record_batch in record_batches:
        *key_columns, offsets, values = (
            array.to_numpy(zero_copy_only=False) for array in record_batch.columns
        )
        boundaries = (
            np.flatnonzero(
                np.logical_or.reduce(
                    [column[1:] != column[:-1] for column in key_columns]
                )
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), record_batch.num_rows]):
            yield ExportKey(*(column.item(start) for column in key_columns)), offsets[
                start:end
            ].tolist(), values[start:end].tolist()


def _write_export(
    export_key: ExportKey,
    slices: Iterator[tuple[ExportKey, list[int], list[str | None]]],
    write: WriteFn,
) -> tuple:
    digest = hashlib.sha256()
    message_count = 0
    byte_count = 0
    first_offset = None
    last_offset = None
    for _, offsets, values in slices:
        write(export_key, values)
        payload = encode_lines(values)
        digest.update(payload)
        first_offset = first_offset if message_count else offsets[0]
        last_offset = offsets[-1]
        message_count += len(values)
        byte_count += len(payload)
    return (
        *export_key,
        message_count,
        first_offset,
        last_offset,
        byte_count,
        digest.hexdigest(),
    )


def make_folder_writer(spark: SparkSession, output_dir: str) -> WriterFactory:
    """Return a writer factory that creates one file per task, writing a JSON header line before each slice's lines.

    File names are unique to this factory, so existing files in the directory are not overwritten.
    """
    task_folder = TaskFolder(spark, output_dir)
    suffix = f"{uuid4().hex}.txt"

    @contextmanager
    def open_writer() -> Iterator[WriteFn]:
        def write(export_key: ExportKey, values: Sequence[str | None]) -> None:
            payload = encode_lines(values)
            stream.write(
                json.dumps({**export_key._asdict(), "bytes": len(payload)}).encode()
                + b"\n"
                + payload
            )

        with task_folder.create(task_folder.own_name(suffix)) as stream:
            yield write

    return open_writer

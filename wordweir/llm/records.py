"""Read and write token ids as length-delimited records, with an offset index for random access.

A dataset directory contains a ``records.bin`` and an ``index.bin`` file per shard, plus a ``manifest`` Parquet
table that lists the shards and is committed only after all are complete. All numbers are little-endian::

    record   u64 payload length | u32 length checksum | payload | u32 payload checksum
    payload  i64 doc_id | u8 has_id flag | u8 bytes per token id | token ids
    index    per record: i64 byte offset | i64 size in bytes | i64 token offset within the shard

Checksums are masked CRC-32s (rotated and offset), so they stay effective when nested in other checksummed data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordweir.errors import WordweirError
from wordweir.llm.tables import document_id, sanitize_text
from wordweir.llm.tokens import Encoder, split_batches_by_size, read_tokenizer
from wordweir.sinks.task_files import TaskFolder

MANIFEST_SCHEMA = "shard INT, records_file STRING, index_file STRING, n_records BIGINT, n_tokens BIGINT"
RECORDS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
INDEX_SCHEMA = (
    "record BIGINT, records_file STRING, offset BIGINT, size BIGINT, start BIGINT"
)

# Standard delta for masked CRCs.
_CRC_MASK_DELTA = 0xA282EAD8
_HEAD, _HEAD_BYTES, _CHECKSUM_BYTES = "<QI", 12, 4
_LABEL, _LABEL_BYTES = "<q?B", 10
_OUTPUT_BATCH_BYTES = 8 << 20


class CorruptRecordError(WordweirError):
    """Raised when a record is truncated or fails checksum validation."""


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a checksummed, length-delimited record."""
    payload = (
        struct.pack(_LABEL, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    header = struct.pack(
        _HEAD, len(payload), _masked_crc(struct.pack("<Q", len(payload)))
    )
    return b"".join((header, payload, struct.pack("<I", _masked_crc(payload))))


def read_record(stream: pa.NativeFile) -> tuple[int | None, np.ndarray]:
    """Read the next record's document id and token ids, validating its length before reading the payload."""
    header = stream.read(_HEAD_BYTES)
    if len(header) < _HEAD_BYTES or struct.unpack(_HEAD, header)[1] != _masked_crc(
        header[:-_CHECKSUM_BYTES]
    ):
        raise CorruptRecordError("the length of a record is damaged or missing")
    payload = stream.read(struct.unpack(_HEAD, header)[0])
    if stream.read(_CHECKSUM_BYTES) != struct.pack("<I", _masked_crc(payload)):
        raise CorruptRecordError("the payload of a record is damaged or cut short")
    doc_id, has_id, itemsize = struct.unpack_from(_LABEL, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{itemsize}", offset=_LABEL_BYTES
    )


def write_records(
    docs: DataFrame,
    path: str,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` as a record, sorted by ``doc_id``. Returns the manifest.

    Each task streams one range partition to its own files. Retries are idempotent, overwriting them with the same
    bytes. If ``shards`` is unset, Spark's shuffle settings determine the shard count. Fails if ``path`` already
    contains a manifest.

    Null or empty text produces a record containing only ``end_id``. Every row is written: null ids sort first,
    and duplicate ids are ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    files = TaskFolder(docs.sparkSession, path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_size(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_definition)
        eos = np.array([end_id], encoder.id_type)
        filenames = {
            "records_file": files.own_name("records.bin"),
            "index_file": files.own_name("index.bin"),
        }
        offset = n_records = n_tokens = 0
        with files.create(filenames["records_file"]) as records, files.create(
            filenames["index_file"]
        ) as index:
            for batch in chain([first_batch], batches):
                token_ids, doc_offsets = encoder.encode(batch["text"])
                for doc_id, doc_tokens in zip(
                    batch["doc_id"].to_pylist(), np.split(token_ids, doc_offsets[1:-1])
                ):
                    size = records.write(
                        serialize_record(doc_id, np.concatenate([doc_tokens, eos]))
                    )
                    index.write(struct.pack("<qqq", offset, size, n_tokens))
                    offset, n_records, n_tokens = (
                        offset + size,
                        n_records + 1,
                        n_tokens + len(doc_tokens) + 1,
                    )
        shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    **filenames,
                    "n_records": n_records,
                    "n_tokens": n_tokens,
                }
            ]
        )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sharded = docs.select(document_id(), sanitize_text()).repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    sharded.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, with its global record and token offsets as ``first_record`` and ``first_token``."""
    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"first_{unit}": F.coalesce(F.sum(f"n_{unit}s").over(window), F.lit(0))
        for unit in ("record", "token")
    }
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumns(offsets)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate all records, one task per shard. Corrupt data raises CorruptRecordError in the task.

    ``start`` is the record's global token offset, and ``ids`` holds its token ids as little-endian
    uint32 values.
    """
    files = TaskFolder(spark, path)

    def scan(
        shards: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for shard in _iter_rows(shards):
            token_offset = shard["first_token"]
            with pa.BufferedInputStream(
                files.open(shard["records_file"]), 1 << 20
            ) as stream:
                for _ in range(shard["n_records"]):
                    doc_id, token_ids = read_record(stream)
                    yield token_offset, doc_id, token_ids
                    token_offset += len(token_ids)

    return _repartition_manifest(spark, path).mapInArrow(
        lambda shards: _to_record_batches(scan(shards)), RECORDS_SCHEMA
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return record locations using only the index files. ``record`` is a zero-based index across all shards."""
    files = TaskFolder(spark, path)

    def scan(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(shards):
            with files.open(shard["index_file"]) as stream:
                offsets, sizes, token_offsets = (
                    np.frombuffer(stream.read(), "<i8").reshape(shard["n_records"], 3).T
                )
            yield pa.record_batch(
                {
                    "record": shard["first_record"] + np.arange(len(offsets)),
                    "records_file": pa.repeat(shard["records_file"], len(offsets)),
                    "offset": offsets,
                    "size": sizes,
                    "start": shard["first_token"] + token_offsets,
                }
            )

    return _repartition_manifest(spark, path).mapInArrow(scan, INDEX_SCHEMA)


def read_shuffled(
    spark: SparkSession, path: str, seed: int, partitions: int
) -> DataFrame:
    """Return the rows of ``read_records`` in a random order set by ``seed``. Spark shuffles only the index entries."""
    files = TaskFolder(spark, path)

    def fetch_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for filename, file_entries in groupby(
            _iter_rows(batches), itemgetter("records_file")
        ):
            with files.open(filename) as stream:
                for entry in file_entries:
                    yield entry["start"], *read_record(
                        pa.BufferReader(stream.read_at(entry["size"], entry["offset"]))
                    )

    shuffle_key = F.xxhash64(F.lit(seed), "record")
    entries = (
        read_index(spark, path)
        .repartition(partitions, shuffle_key)
        .sortWithinPartitions(shuffle_key, "record")
    )
    return entries.mapInArrow(
        lambda batches: _to_record_batches(fetch_records(batches)), RECORDS_SCHEMA
    )


def _masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF


def _repartition_manifest(spark: SparkSession, path: str) -> DataFrame:
    manifest = read_manifest(spark, path)
    return manifest.repartition(max(manifest.count(), 1))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    records: Iterable[tuple[int, int | None, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    rows, batch_bytes = [], 0
    for start, doc_id, ids in records:
        rows.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.astype("<u4").tobytes(),
            }
        )
        batch_bytes += len(rows[-1]["ids"]) + 256
        if batch_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)

"""Tests for token records: binary format, sequential and shuffled round trips, and corruption detection."""

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import documents, encode, edge_case_texts, generate_text
from tests.support import collect_sorted_rows
from wordweir.llm import records

TEXTS = [
    (doc_id, generate_text(Random(doc_id), doc_id % 70))
    for doc_id in Random(4).sample(range(10**6), 120)
] + edge_case_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records"))
    manifest_df = records.write_records(
        documents(spark, TEXTS).repartition(3), path, end_id=50256, shards=4
    )
    assert manifest_df.count() == 4
    return path


def test_serialized_record_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -7, 1, 2, 513, 0)
    assert records.serialize_record(
        -7, np.array([513, 0], "<u2")
    ) == length + masked_crc(length) + payload + masked_crc(payload)


def test_detects_corruption_and_truncation_at_every_byte():
    record = records.serialize_record(None, np.array([1, 70_000], "<u4"))
    doc_id, token_ids = records.read_record(pa.BufferReader(record))
    assert (doc_id, token_ids.tolist()) == (None, [1, 70_000])
    for offset in range(len(record)):
        # Synthetic corruption: truncate the record or flip a bit at this offset.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 64]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.read_record(pa.BufferReader(corrupted))


def test_records_round_trip_in_doc_id_order(spark, folder):
    rows = sorted(
        collect_sorted_rows(records.read_records(spark, folder)), key=lambda row: row[1]
    )
    decoded = [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for doc_id, _, _, token_bytes in rows
    ]
    assert sorted(decoded, key=str) == sorted(
        ((doc_id, [*encode(text), 50256]) for doc_id, text in TEXTS), key=str
    )
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in TEXTS if doc_id is not None),
    ]
    assert [row[2] for row in rows] == [len(token_ids) for _, token_ids in decoded]
    assert [row[1] for row in rows] == [0, *accumulate(row[2] for row in rows[:-1])]


def test_read_shuffled_returns_same_records_in_seeded_order(spark, folder):
    shuffled_df, same_seed_df, other_seed_df = (
        records.read_shuffled(spark, folder, seed, partitions=2) for seed in (1, 1, 2)
    )
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        records.read_records(spark, folder)
    )
    orders = [
        [row.start for row in df.select("start").collect()]
        for df in (shuffled_df, same_seed_df, other_seed_df)
    ]
    assert orders[0] == orders[1] != orders[2] and orders[0] != sorted(orders[0])


def test_write_records_fails_if_completed_output_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        records.write_records(documents(spark, TEXTS[:1]), folder)


def test_empty_input_writes_no_records(spark, location):
    assert records.write_records(documents(spark, []), location).count() == 0
    assert collect_sorted_rows(records.read_records(spark, location)) == []

"""Test file sources, raw message decoding and Kafka source options."""

import json
import os
from collections import Counter
from datetime import datetime, timezone
from random import Random
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    at,
    create_df,
    message,
    collect_sorted_rows,
    split_into_words,
)
from wordweir.errors import WordweirError
from wordweir.operators.positions import only_listed, resume_from
from wordweir.plans import reading
from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.sources.broker import BrokerSource, records_to_messages
from wordweir.sources.messages import LogSource, skip_consumed, skip_unlisted
from wordweir.streaming.batch_counts import BatchCounts
from wordweir.streaming.outputs import RECORDS, drain_to_output

POSITIONS_SCHEMA = "topic STRING, partition_id INT, next_offset BIGINT"
KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def raw_messages(data_dir):
    return {
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/raw_messages.parquet").to_pylist()
    }


def decode_utf8(data):
    return None if data is None else data.decode(errors="replace")


def test_decoded_messages_match_python_reference(spark, data_dir):
    def is_malformed(*fields):
        return any(
            data is not None and decode_utf8(data).encode() != data for data in fields
        )

    assert collect_sorted_rows(reading.decode_messages(spark, data_dir)) == sorted(
        (*message_id, decode_utf8(key), decode_utf8(value), is_malformed(key, value))
        for *message_id, key, value, _ in raw_messages(data_dir)
    )


def test_raw_message_word_counts_match_python_reference(spark, data_dir):
    values = [
        (topic, decode_utf8(value)) for topic, *_, value, _ in raw_messages(data_dir)
    ]
    expected_counts = Counter(
        (topic, word) for topic, value in values for word in split_into_words(value)
    )
    assert collect_sorted_rows(
        reading.raw_stream_word_counts(spark, data_dir)
    ) == sorted((*key, n) for key, n in expected_counts.items())


def test_single_file_source_ignores_sibling_files(spark, tmp_path, location):
    for offset, name in enumerate(["log.parquet", "log.parquet2", "old-log.parquet"]):
        pq.write_table(
            create_arrow_table([message(offset, name)], MESSAGE_SCHEMA), tmp_path / name
        )
    stream = LogSource(str(tmp_path / "log.parquet")).open(spark)
    assert collect_sorted_rows(
        drain_to_output(stream, RECORDS, location).select("msg_value")
    ) == [("log.parquet",)]


def test_row_groups_below_stored_offsets_are_skipped(spark, tmp_path):
    messages = [
        message(offset, "a", partition=partition)
        for partition in (0, 1)
        for offset in range(100)
    ]
    pq.write_table(
        create_arrow_table(messages, MESSAGE_SCHEMA),
        tmp_path / "log.parquet",
        row_group_size=10,
    )
    stream = LogSource(str(tmp_path / "log.parquet")).open(
        spark, ["t"], create_df(spark, [("t", 0, 95)], POSITIONS_SCHEMA)
    )
    query = (
        stream.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/saved")
    )
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 10 + 100


@pytest.mark.parametrize(
    ("skip", "unlisted_rows"), [(skip_consumed, 100), (skip_unlisted, 0)]
)
def test_row_groups_are_skipped_for_1000_partitions(
    spark, tmp_path, skip, unlisted_rows
):
    messages = [
        message(offset, "a", partition=partition)
        for partition in range(1001)
        for offset in range(100)
    ]
    # Each row group holds ten offsets from each of 125 partitions, simulating a log written over time.
    messages.sort(key=lambda msg: (msg.partition_id // 125, msg.msg_offset // 10))
    pq.write_table(
        create_arrow_table(messages, MESSAGE_SCHEMA),
        tmp_path / "log.parquet",
        row_group_size=1250,
    )
    positions_df = create_df(
        spark,
        [("t", partition, 90 + partition % 7) for partition in range(1000)],
        POSITIONS_SCHEMA,
    )
    stream = skip(LogSource(str(tmp_path / "log.parquet")).open(spark), positions_df)
    query = (
        stream.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/saved")
    )
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 1000 * 10 + unlisted_rows


@pytest.mark.parametrize(
    ("skip", "join"), [(skip_consumed, resume_from), (skip_unlisted, only_listed)]
)
def test_offset_prefilter_preserves_results_for_many_topics_with_unlisted_partitions(
    spark, skip, join
):
    rng = Random(2)
    partitions = [
        (f"t{topic}", partition) for topic in range(12) for partition in range(20)
    ]
    log = [
        message(offset, "a", topic=topic, partition=partition)
        for topic, partition in partitions
        for offset in range(9)
    ]
    positions_df = create_df(
        spark,
        [(*key, rng.randint(3, 8)) for key in rng.sample(partitions, 200)],
        POSITIONS_SCHEMA,
    )
    log = create_df(spark, log, MESSAGE_SCHEMA)
    assert collect_sorted_rows(
        join(skip(log, positions_df), positions_df)
    ) == collect_sorted_rows(join(log, positions_df))


def test_late_file_is_read_regardless_of_modification_time(inbox, location):
    inbox.deliver(message(1, "new"))
    drain_to_output(inbox.stream(), RECORDS, location)
    os.utime(inbox.deliver(message(0, "restored from a backup")), (1, 1))
    assert drain_to_output(inbox.stream(), RECORDS, location).count() == 2


@pytest.mark.parametrize(
    ("since", "start"),
    [
        (None, {"startingOffsets": "earliest"}),
        (
            at(0.5),
            {
                "startingTimestamp": "1741996500500",
                "startingOffsetsByTimestampStrategy": "latest",
            },
        ),
    ],
)
def test_group_without_offsets_starts_from_earliest_or_timestamp(spark, since, start):
    broker = BrokerSource(
        "host:9092", {"t": 1, "u": 1}, settings={"minPartitions": "64"}
    )
    common_options = {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "t,u",
        "minPartitions": "64",
    }
    rate_limit_options = {"maxOffsetsPerTrigger": "10000000"}
    assert (
        broker.options(["t", "u"], create_df(spark, [], POSITIONS_SCHEMA), since)
        == common_options | rate_limit_options | start
    )


@pytest.mark.parametrize(("since", "unlisted"), [(None, -2), (at(0), -1)])
def test_stored_offsets_set_starting_offsets_and_require_partition_count(
    spark, since, unlisted
):
    positions_df = create_df(
        spark, [("t", 0, 7), ("t", 2, 5 * 10**9), ("t", 9, 1)], POSITIONS_SCHEMA
    )
    options = BrokerSource("host:9092", {"t": 3}).options(["t"], positions_df, since)
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": 7, "1": unlisted, "2": 5 * 10**9}
    }
    with pytest.raises(WordweirError, match="number of partitions"):
        BrokerSource("host:9092").options(["t"], positions_df, since)


def test_converts_kafka_records_to_messages(spark):
    # The invalid UTF-8 byte is synthetic test data.
    records_df = create_df(
        spark,
        [(None, b"a\xff", "t", 1, 7, at(3), 0), (b"k", None, "t", 1, 8, at(4), 1)],
        KAFKA_RECORD_SCHEMA,
    )
    started_at = datetime.now(timezone.utc)
    messages_df = records_to_messages(records_df).drop("stamped_at")
    assert messages_df.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
    create_time_row, log_append_time_row = collect_sorted_rows(messages_df)
    assert (
        create_time_row[:5] + create_time_row[6:] == ("t", 1, 7, None, "a\ufffd", at(3))
        and create_time_row[5] >= started_at
    )
    assert log_append_time_row == ("t", 1, 8, "k", None, at(4), None)


def test_record_with_lagging_producer_clock_is_counted_exactly_once(spark, location):
    now = datetime.now(timezone.utc)
    records_df = create_df(
        spark,
        [(None, b"a", "t", 0, 7, now, 0), (None, b"slow", "t", 0, 8, at(0), 0)],
        KAFKA_RECORD_SCHEMA,
    )
    mock_spark = MagicMock()
    mock_spark.readStream.format().options().load.return_value = records_df
    job = BatchCounts(spark, location)
    for _ in range(2):
        messages_df = BrokerSource("host:9092", {"t": 1}).open(
            mock_spark, ["t"], create_df(spark, [], POSITIONS_SCHEMA), now
        )
        job.process(job.narrow(messages_df))
    assert collect_sorted_rows(job.result().drop("batch_id")) == [("a", 1), ("slow", 1)]

"""Message sources for consumer jobs, and decoding of raw messages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from hashlib import sha256
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordweir.functions.text import decode_utf8, is_malformed_utf8
from wordweir.operators.positions import resume_from
from wordweir.schemas import MESSAGE_SCHEMA, PARTITION_COLUMNS
from wordweir.sources.tables import stream_files

# At about twice these limits, the generated scan code is too large for the JVM to compile and runs 10x slower.
_MAX_PUSHDOWN_PARTITIONS = 32
_MAX_PUSHDOWN_RANGES = 16


class MessageSource(Protocol):
    """Interface for streaming message sources.

    ``in_order`` guarantees that all messages below a committed offset have been delivered when a job restarts.
    """

    in_order: bool

    def open(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        positions: DataFrame | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Stream messages from ``topics`` (all topics by default).

        Partitions listed in ``positions`` start at those offsets; the rest start at timestamp ``since``, if given.
        """


def get_reader_name(source: MessageSource, topics: Sequence[str] | None) -> str:
    """Return the checkpoint name for this source type and set of topics.

    Changing a job's topics starts a new checkpoint; its receipts deduplicate messages it has already processed.
    """
    topics_key = (
        "all"
        if topics is None
        else sha256(repr(sorted(set(topics))).encode()).hexdigest()[:16]
    )
    return f"{type(source).__name__}-{topics_key}"


@dataclass(frozen=True)
class LogSource:
    """A message log stored as Parquet files, which may contain duplicates and arrive out of order."""

    path: str
    in_order: bool = False
    trigger_bytes: int | None = None

    def open(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        positions: DataFrame | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Stream the log, pushing topic and offset filters down to the scan."""
        log = stream_files(spark, self.path, MESSAGE_SCHEMA, self.trigger_bytes)
        if topics is not None:
            log = log.filter(F.col("topic").isin(list(topics)))
        if positions is not None:
            return resume_from(skip_consumed(log, positions), positions, since)
        return log if since is None else log.filter(F.col("arrived_at") >= F.lit(since))


def skip_consumed(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Skip consumed offsets with pushdown predicates, which can prune row groups where a join cannot.

    The number of predicates is bounded: large sets of partitions are grouped into contiguous ranges that use
    their minimum offset. This only reduces I/O, so the join against ``positions`` is still required.
    """
    bounds = positions.select(
        "topic", "partition_id", "partition_id", "next_offset"
    ).take(_MAX_PUSHDOWN_PARTITIONS + 1)
    if len(bounds) > _MAX_PUSHDOWN_PARTITIONS:
        contiguous_groups = _split_partition_ranges(
            positions, _MAX_PUSHDOWN_RANGES // 2
        ).groupBy("topic", "stretch", "run")
        ranges_df = contiguous_groups.agg(*_range_bound_aggregates()).drop(
            "stretch", "run"
        )
        bounds = ranges_df.orderBy(F.expr("(high - low + 1D) * offset").desc()).take(
            _MAX_PUSHDOWN_RANGES
        )
    predicates_by_topic = defaultdict(list)
    for topic, low, high, offset in bounds:
        out_of_range = (
            f"partition_id <> {low}"
            if low == high
            else f"partition_id < {low} OR partition_id > {high}"
        )
        predicates_by_topic[topic].append(f"({out_of_range} OR msg_offset >= {offset})")
    for topic, predicates in predicates_by_topic.items():
        log = log.filter((F.col("topic") != topic) | F.expr(" AND ".join(predicates)))
    return log


def skip_unlisted(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Prefilter like ``skip_consumed``, for readers that need only the partitions in ``positions``.

    A partition with a null offset is read in full.
    """
    buckets = _split_partition_ranges(
        positions.fillna({"next_offset": -(2**63)}), _MAX_PUSHDOWN_RANGES
    ).groupBy("stretch")
    predicates = (
        F.col("topic").between(min_topic, max_topic)
        & F.col("partition_id").between(low, high)
        & (F.col("msg_offset") >= offset)
        for _, min_topic, max_topic, low, high, offset in buckets.agg(
            F.min("topic"), F.max("topic"), *_range_bound_aggregates()
        ).collect()
    )
    return log.filter(reduce(or_, predicates, F.lit(False)))


def _split_partition_ranges(positions: DataFrame, num_buckets: int) -> DataFrame:
    """Assign sorted partitions to buckets (``stretch``). Consecutive partition IDs share a ``run`` value."""
    window = Window.orderBy(*PARTITION_COLUMNS)
    island_id = F.col("partition_id").cast("long") - F.row_number().over(window)
    return positions.withColumns(
        {"stretch": F.ntile(num_buckets).over(window), "run": island_id}
    )


def _range_bound_aggregates() -> list[Column]:
    partition = F.col("partition_id")
    return [
        F.min(partition).alias("low"),
        F.max(partition).alias("high"),
        F.min("next_offset").alias("offset"),
    ]


def decode(raw_df: DataFrame) -> DataFrame:
    """Decode ``key_bytes`` and ``value_bytes`` into ``msg_key`` and ``msg_value``, and add a ``malformed`` flag."""
    return raw_df.select(
        *(name for name in raw_df.columns if name not in ("key_bytes", "value_bytes")),
        decode_utf8("key_bytes").alias("msg_key"),
        decode_utf8("value_bytes").alias("msg_value"),
        (is_malformed_utf8("key_bytes") | is_malformed_utf8("value_bytes")).alias(
            "malformed"
        ),
    )

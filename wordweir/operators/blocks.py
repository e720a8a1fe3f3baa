"""Iterative processing of tokenized rows without reshuffling them on each pass.

Rows are dictionary-encoded once into chunks, which are grouped into cached blocks with a bounded vocabulary.
Per-word values are hash-partitioned into shards. Each block and each shard is one partition. A pass shuffles one
value per block and distinct word, regardless of word frequency, and has no single-task bottleneck.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Start a new block once a chunk brings the current block to at least this many distinct words.
BLOCK_VOCABULARY = 1_000_000

_PACKED_SCHEMA = "block BIGINT, is_chunk BOOLEAN, part BINARY"


class Chunk(NamedTuple):
    """A batch of rows: the flattened ``words`` as indexes into ``vocabulary``, plus each row's length and value."""

    vocabulary: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    values: Any

    def sum_by_word(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per entry of ``words``) for each entry of ``vocabulary``."""
        return np.bincount(self.words, weights, len(self.vocabulary))


class WordBlocks:
    """The ``chunks`` keyed by block, with routing tables to and from shards, which store one numeric row per word."""

    def __init__(self, packed: RDD, persist: Callable[[RDD], RDD]):
        self._count = num_shards = packed.getNumPartitions()
        self.chunks = packed.filter(lambda row: row[1][0]).mapValues(
            lambda part: Chunk(*pickle.loads(part[1]))
        )
        vocabularies = packed.filter(lambda row: not row[1][0]).mapValues(
            lambda part: pickle.loads(part[1])
        )
        partitioned = persist(
            vocabularies.mapValues(partial(_partition_words, shards=num_shards))
        )
        by_shard = partitioned.flatMap(
            lambda row: (
                (shard, (row[0], words)) for shard, (_, words) in row[1].items()
            )
        )
        shard_vocabularies = persist(
            by_shard.groupByKey(num_shards).mapValues(_build_shard_vocabulary)
        )
        self._places = persist(
            partitioned.mapValues(
                lambda parts: {shard: indexes for shard, (indexes, _) in parts.items()}
            )
        )
        self._words = shard_vocabularies.mapValues(lambda shard: shard[0])
        self._slots = persist(shard_vocabularies.mapValues(lambda shard: shard[1]))
        self.vocabulary_size = self._words.values().map(len).sum()

    def sum_by_word(self, chunks: RDD, map_fn: Callable[[Chunk], np.ndarray]) -> RDD:
        """Return shards of per-word sums. ``map_fn`` returns one row per word in a chunk's vocabulary."""

        def sum_block(
            block: int, block_indexes: dict, block_chunks: Iterator[Chunk]
        ) -> Iterator[tuple]:
            sums = _scatter_add(
                block_indexes,
                ((chunk.vocabulary, map_fn(chunk)) for chunk in block_chunks),
            )
            return (
                (shard, (block, sums[indexes]))
                for shard, indexes in block_indexes.items()
            )

        def merge_sums(
            shard: int, shard_indexes: dict, parts: Iterator[tuple]
        ) -> Iterator[tuple]:
            yield shard, _scatter_add(
                shard_indexes, ((shard_indexes[block], sums) for block, sums in parts)
            )

        return _join_partition_head(
            self._slots,
            self._sent(_join_partition_head(self._places, chunks, sum_block)),
            merge_sums,
        )

    def look_up(
        self, chunks: RDD, shards: RDD, update_fn: Callable[[Chunk, np.ndarray], Any]
    ) -> RDD:
        """Replace each chunk's ``values`` by applying ``update_fn`` to the chunk and its vocabulary's shard rows."""

        def route_rows(
            shard: int, shard_indexes: dict, tables: Iterator[np.ndarray]
        ) -> Iterator[tuple]:
            return (
                (block, (shard, table[indexes]))
                for table in tables
                for block, indexes in shard_indexes.items()
            )

        def build_table(
            block: int, block_indexes: dict, parts: Iterator[tuple]
        ) -> Iterator[tuple]:
            yield block, _scatter_add(
                block_indexes, ((block_indexes[shard], rows) for shard, rows in parts)
            )

        def update_chunks(
            block: int, table: np.ndarray, block_chunks: Iterator[Chunk]
        ) -> Iterator[tuple]:
            return (
                (
                    block,
                    chunk._replace(values=update_fn(chunk, table[chunk.vocabulary])),
                )
                for chunk in block_chunks
            )

        tables = _join_partition_head(
            self._places,
            self._sent(_join_partition_head(self._slots, shards, route_rows)),
            build_table,
        )
        return _join_partition_head(tables, chunks, update_chunks)

    def to_table(self, shards: RDD, value_col: str) -> DataFrame:
        """Convert shards to a DataFrame with each ``word`` and its values in the array column ``value_col``."""

        def to_rows(
            _shard: int, words: list, tables: Iterator[np.ndarray]
        ) -> Iterator[tuple]:
            return (
                (word, row.tolist())
                for table in tables
                for word, row in zip(words, table)
            )

        df = _join_partition_head(self._words, shards, to_rows).toDF(
            f"word BINARY, {value_col} ARRAY<DOUBLE>"
        )
        return df.withColumn("word", F.col("word").cast("string"))

    def from_table(self, df: DataFrame, value_col: str, width: int) -> RDD:
        """Convert a DataFrame to shards (the inverse of ``to_table``). Missing words are filled with zeros."""

        def build_shard(
            shard: int, words: list, rows: Iterator[tuple]
        ) -> Iterator[tuple]:
            word_to_index = dict(zip(words, count()))
            values = np.zeros((len(words), width))
            for word, row in rows:
                if word in word_to_index:
                    values[word_to_index[word]] = row
            yield shard, values

        num_shards = self._count
        word_rows = df.select(F.col("word").cast("binary"), value_col).rdd
        return _join_partition_head(
            self._words,
            self._sent(
                word_rows.map(
                    lambda row: (_get_shard_id(row[0], num_shards), tuple(row))
                )
            ),
            build_shard,
        )

    def _sent(self, rows: RDD) -> RDD:
        """Repartition re-keyed rows. The ``map`` clears the stale partitioner so Spark does not skip the shuffle."""
        return rows.map(tuple).partitionBy(self._count)


@contextmanager
def word_blocks(rows: DataFrame, chunk_rows: int = 10_000) -> Iterator[WordBlocks]:
    """Pack rows of nonempty ``words`` and a numeric ``value`` into blocks, cached until the context exits.

    The rows must be read from a stored table so that a recomputed task assigns the same word indexes.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    input_df = rows.select(F.col("words").cast("array<binary>"), "value").coalesce(
        parallelism
    )
    pickled = input_df.mapInArrow(
        partial(
            _pack_blocks,
            tasks=parallelism,
            limit=BLOCK_VOCABULARY,
            chunk_rows=chunk_rows,
        ),
        _PACKED_SCHEMA,
    )
    with ExitStack() as stack:

        def persist(rdd: RDD) -> RDD:
            stack.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        parts = persist(
            pickled.rdd.map(lambda row: (row.block, (row.is_chunk, row.part)))
        )
        blocks = WordBlocks(
            persist(parts.partitionBy(parts.keys().fold(0, max) + 1)), persist
        )
        parts.unpersist()
        yield blocks


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], tasks: int, limit: int, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's serialized chunks, followed by the word list that their vocabularies index into."""
    slices = (
        batch.slice(start, chunk_rows)
        for batch in batches
        for start in range(0, len(batch), chunk_rows)
    )
    for block in count(TaskContext.get().partitionId(), tasks):
        word_to_index: dict[bytes | None, int] = {}
        for batch in slices:
            encoded = batch["words"].flatten().dictionary_encode(null_encoding="encode")
            words = encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            )
            vocabulary = _dictionary_encode(
                encoded.dictionary.to_numpy(zero_copy_only=False), word_to_index
            )
            chunk = (
                vocabulary,
                words,
                batch["words"].value_lengths().to_numpy(),
                batch["value"].to_numpy(),
            )
            yield pa.record_batch(
                {"block": [block], "is_chunk": [True], "part": [pickle.dumps(chunk)]}
            )
            if len(word_to_index) >= limit:
                break
        if not word_to_index:
            return
        yield pa.record_batch(
            {
                "block": [block],
                "is_chunk": [False],
                "part": [pickle.dumps(list(word_to_index))],
            }
        )


def _dictionary_encode(words: list, word_to_index: dict) -> np.ndarray:
    return np.array(
        [word_to_index.setdefault(word, len(word_to_index)) for word in words], np.int32
    )


def _get_shard_id(word: bytes | None, shards: int) -> int:
    return crc32(word or b"") % shards


def _partition_words(words: list, shards: int) -> dict[int, tuple[np.ndarray, list]]:
    """Hash-partition a block's vocabulary, returning the block-level indexes and the words for each shard."""
    by_shard: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_shard.setdefault(_get_shard_id(word, shards), []).append(i)
    return {
        shard: (np.array(indexes, np.int32), [words[i] for i in indexes])
        for shard, indexes in by_shard.items()
    }


def _build_shard_vocabulary(
    parts: Iterator[tuple[int, list]],
) -> tuple[list, dict[int, np.ndarray]]:
    """Return a shard's vocabulary and, for each block, the indexes of its words in that vocabulary."""
    word_to_index: dict[bytes | None, int] = {}
    shard_indexes = {
        block: _dictionary_encode(block_words, word_to_index)
        for block, block_words in sorted(parts)
    }
    return list(word_to_index), shard_indexes


def _scatter_add(
    routing_table: dict[int, np.ndarray], parts: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Sum ``(indexes, rows)`` parts into an array sized to fit ``routing_table``. Indexes must be unique per part."""
    sums = None
    for part_indexes, rows in parts:
        if sums is None:
            sums = np.zeros(
                (
                    max(indexes.max() for indexes in routing_table.values()) + 1,
                    *rows.shape[1:],
                )
            )
        sums[part_indexes] += rows
    return sums


def _join_partition_head(
    heads: RDD, rows: RDD, combine: Callable[[int, Any, Iterator], Iterator[tuple]]
) -> RDD:
    """Join each partition's single ``heads`` record to its rows. Unlike ``cogroup``, this streams rows one by one."""

    def join_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, head in partition:
            yield from combine(key, head, (row for _, row in partition))

    # A union of co-partitioned RDDs concatenates their corresponding partitions.
    return heads.union(rows).mapPartitions(join_partition, preservesPartitioning=True)

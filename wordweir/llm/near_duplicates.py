"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures (Li and König, 2010).

Each signature is split into chunks. By the pigeonhole principle, two signatures within the Hamming radius have a
chunk in which at most ``radius // chunks`` values differ (Norouzi et al., 2012). Each chunk is indexed once per
combination of that many masked values, so every such pair shares a join key. Candidate pairs are then verified
against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wordweir.llm.tables import NARROW_ROWS, content_key, document_id, exclude_rows
from wordweir.llm.tiles import find_spanning_edges
from wordweir.operators.graphs import connected_components
from wordweir.operators.keyed import join_skewed, top_n_by_key
from wordweir.session import (
    MaterializeFn,
    broadcast_table_if_small,
    materialize,
    scratch,
)

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash signature parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity for two shingle sets to match, as a percentage.
    percent: int = 80
    bits: int = 8
    chunks: int = 24
    chunk_size: int = 6
    # False negative rate for a pair exactly at the threshold. It drops sharply at higher similarities.
    miss_chance: float = 2e-4
    # Approximate size limits for one block of a tile, in documents and in shingles.
    block_documents: int = 512
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.bits <= 8
            and 1 <= self.chunk_size <= 8
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "bits and chunk_size must lie between 1 and 8, and a shingle needs a word"
            )
        if self.radius // self.chunks >= self.chunk_size:
            raise ValueError(
                "these signatures cannot tell such a low similarity from none"
            )

    @cached_property
    def radius(self) -> int:
        """Maximum Hamming distance, in signature values, for a candidate pair."""
        n = self.chunks * self.chunk_size
        p_diff = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf < 1 - self.miss_chance for cdf in accumulate(pmf))

    def shingle_set(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than one shingle is hashed whole."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ (hashes >> 32) ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, packed as one 64-bit integer per chunk and one byte per value."""
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._permutations[0]), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE] ^ self._permutations[0]
            )
            permuted *= self._permutations[1]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        values = np.zeros((self.chunks, 8), np.uint8)
        values[:, : self.chunk_size] = (
            min_hashes * _HASH_MULTIPLIER >> (64 - self.bits)
        ).reshape(self.chunks, -1)
        return values.view("<i8").ravel()

    def within_radius(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        values = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(batch), -1)
        )
        return (
            np.bitwise_count((values[left] != values[right]).view(np.uint64)).sum(
                axis=1
            )
            <= self.radius
        )

    def confirmed(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that are within the Hamming radius and meet the Jaccard threshold."""
        hashes = batch["shingles"].values.to_numpy().view(np.uint64)
        offsets = batch["shingles"].offsets.to_numpy()
        is_match = self.within_radius(batch, left, right)
        for pair_idx, a, b in zip(
            np.flatnonzero(is_match), left[is_match], right[is_match]
        ):
            merged = np.concatenate(
                [
                    hashes[offsets[a] : offsets[a + 1]],
                    hashes[offsets[b] : offsets[b + 1]],
                ]
            )
            merged.sort(kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            is_match[pair_idx] = 100 * intersection_size >= self.percent * (
                len(merged) - intersection_size
            )
        return is_match

    @cached_property
    def _permutations(self) -> np.ndarray:
        """XOR mask and odd multiplier for each MinHash permutation."""
        coefficients = [
            xxh3_64_intdigest(str(k)) >> 32 | 1
            for k in range(2 * self.chunks * self.chunk_size)
        ]
        return np.array(coefficients, np.uint32).reshape(2, -1, 1)


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near duplicates into connected components.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Identical shingle sets are deduplicated before
    the join, and sets are shuffled only for documents that have a candidate match.

    Null or blank text has an empty shingle set and never matches. Rows that share an id count as one document;
    if their texts differ, the one with the lowest hash is canonical. Rows with a null id are dropped. Other
    columns are ignored, and empty input returns an empty result.
    """
    groups = _assign_groups(docs, config).filter(F.col("component_id").isNotNull())
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one full row per group from ``near_duplicate_groups``. Rows with a null id are always kept."""
    groups = _assign_groups(docs, config)
    key = content_key("text")
    unique_docs = exclude_rows(
        docs, groups.filter(~F.col("kept") | (F.col("rows") > 1)), key
    )
    duplicate_keys = groups.filter(F.col("kept") & (F.col("rows") > 1)).select(
        "doc_id", "content_key"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    rows = docs.select(document_id(), key, F.struct("*").alias("row"))
    duplicates = join_skewed(
        rows,
        broadcast_table_if_small(duplicate_keys, NARROW_ROWS),
        ["doc_id", "content_key"],
    )
    return unique_docs.union(
        top_n_by_key(duplicates, ["doc_id"], [F.xxhash64(F.to_json("row"))], 1).select(
            "row.*"
        )
    )


def find_hamming_edges(
    signatures: DataFrame, config: MinHashConfig, checkpoint: MaterializeFn
) -> DataFrame:
    """Return ``doc_id`` edges that give the same connected components as all ``signature`` pairs within the radius."""
    mask_positions = combinations(
        range(config.chunk_size), config.radius // config.chunks
    )
    masks = [
        np.uint64(sum(0xFF << 8 * i for i in positions)).astype(np.int64).item()
        for positions in mask_positions
    ]
    # Repartition first: each signature explodes into over 100 rows, so one input split is too large for a task.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        signatures.repartition(n_partitions, "doc_id")
        .select("doc_id", F.posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
        .select(
            F.xxhash64("place", "mask", F.col("chunk").bitwiseOR(F.col("mask"))).alias(
                "group"
            ),
            "doc_id",
        )
    )
    buckets = keys.groupBy("group").agg(
        F.count("*").alias("size"), F.array(F.min("doc_id"), F.max("doc_id"))
    )
    collisions = checkpoint(
        buckets.toDF("group", "size", "ends").filter(F.col("size") > 1)
    )
    # Most collisions involve two documents. The min and max ids identify both, so just deduplicate those pairs.
    pairs = collisions.filter(F.col("size") == 2).select("ends").distinct()
    large_buckets = broadcast_table_if_small(
        collisions.filter(F.col("size") > 2).select("group"), NARROW_ROWS
    )
    members = pairs.select(
        F.xxhash64("ends").alias("group"), F.explode("ends").alias("doc_id")
    ).unionByName(keys.join(large_buckets, "group", "left_semi"))
    members = checkpoint(members.withColumn("load", F.lit(1 / config.block_documents)))
    return find_spanning_edges(
        members,
        signatures.select("doc_id", "signature"),
        config.within_radius,
        checkpoint,
    )


def _assign_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per distinct id and text. ``component_id`` is null for an id's non-canonical texts."""
    texts = docs.select(
        document_id(), content_key("text"), F.col("text").cast("binary")
    ).dropna(subset="doc_id")
    with scratch(docs.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, config))
        non_empty = sketches.filter(F.col("stands") & (F.col("n_shingles") > 0))
        deduped = top_n_by_key(non_empty, ["digest"], ["doc_id"], 1)
        deduped = checkpoint(
            deduped.select("doc_id", "content_key", "n_shingles", "digest", "signature")
        )
        clusters = connected_components(
            find_hamming_edges(deduped, config, checkpoint), checkpoint
        )
        roots = connected_components(
            _find_verified_edges(texts, deduped, clusters, config, checkpoint),
            checkpoint,
        )
        with_roots = deduped.join(roots, F.col("doc_id") == F.col("node"), "left")
        components = with_roots.select(
            "digest", F.coalesce("root", "doc_id").alias("component")
        )
        component_id = F.when(F.col("stands"), F.coalesce("component", "doc_id"))
        groups = join_skewed(sketches, components, ["digest"], "left").select(
            "doc_id",
            "content_key",
            "rows",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(groups, "near-duplicate-groups")


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute the shingle count, digest, signature and row count (``rows``) for each distinct id and text."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = (config.shingle_set(text.as_py()) for text in batch["text"])
            columns = zip(
                *(
                    (len(s), xxh3_128_digest(s), config.signature(s))
                    for s in shingle_sets
                )
            )
            yield pa.record_batch(
                [*batch.columns[:2], *map(pa.array, columns)], names=column_names
            )

    column_names = ["doc_id", "content_key", "n_shingles", "digest", "signature"]
    schema = "doc_id BIGINT, content_key BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>"
    sketches = (
        texts.mapInArrow(sketch_batches, schema)
        .groupBy(*column_names)
        .agg(F.count("*").alias("rows"))
    )
    return sketches.withColumn(
        "stands", F.expr("content_key = min(content_key) OVER (PARTITION BY doc_id)")
    )


def _find_verified_edges(
    texts: DataFrame,
    sketches: DataFrame,
    clusters: DataFrame,
    config: MinHashConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return edges verified by Jaccard similarity within each candidate cluster.

    Candidate pairs never span clusters, so shingle sets are shuffled per cluster rather than per pair.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                config.shingle_set(text.as_py()).view(np.int64)
                for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    members = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("doc_id")
    )
    load = F.greatest(
        F.lit(1 / config.block_documents),
        F.least(F.col("n_shingles") / config.block_shingles, F.lit(1)),
    )
    members = checkpoint(
        members.distinct().join(sketches, "doc_id").withColumn("load", load)
    )
    keys = broadcast_table_if_small(
        members.select("doc_id", "content_key"), NARROW_ROWS
    )
    candidates = (
        join_skewed(texts, keys, ["doc_id", "content_key"], "left_semi")
        .select("doc_id", "text")
        .distinct()
    )
    shingles = candidates.mapInArrow(
        shingle_batches, "doc_id BIGINT, shingles ARRAY<BIGINT>"
    )
    payloads = shingles.join(members.select("doc_id", "signature"), "doc_id")
    return find_spanning_edges(
        members.select("group", "doc_id", "load"),
        checkpoint(payloads),
        config.confirmed,
        checkpoint,
    )

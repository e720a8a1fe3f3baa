"""Detect benchmark contamination in documents using SimHash (Charikar, 2002) over item-sized sliding windows.

1. Convert texts to hashed word shingles, down-weighting shingles shared by many items.
2. Split documents into overlapping segments and compute a 64-bit fingerprint for each item-sized window from
   prefix sums. Skip windows with too few benchmark shingles to reach the threshold for any item.
3. Split fingerprints into blocks. Within the Hamming radius, some block differs in at most ``radius // blocks``
   bits. The index contains every such variant of an item's blocks, so an equi-join finds all of these pairs.
4. Keep candidates whose weighted Jaccard similarity over the two bags of shingles reaches the threshold.

All steps are DataFrame operations. The corpus is scanned once, and only candidate segments are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.llm.tables import NARROW_ROWS, content_key, document_id, exclude_rows
from wordweir.llm.text import let, shingles, terms
from wordweir.operators.keyed import join_skewed, top_n_by_key
from wordweir.session import (
    MaterializeFn,
    broadcast_table_if_small,
    materialize,
    scratch,
)

MATCHES_SCHEMA = "doc_id BIGINT, content_key BIGINT, item_id BIGINT, first_word INT, n_words INT, similarity DOUBLE"
# Weight of a shingle found in at most one item. It drops by one each time the number of items containing it doubles.
FULL_WEIGHT = 8

# Cap the Bloom filter of benchmark shingles at 16 MiB. Saturation adds false positives but never false negatives.
_MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class SimHashConfig:
    """Match criteria and candidate search parameters for leak detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    # An exact copy has Hamming distance 0. A window exactly at the default threshold is within 14 bits 95% of the time.
    radius: int = 14
    blocks: int = 5

    def block_masks(self) -> list[list[int]]:
        """Return the single-bit masks for each fingerprint block."""
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        return [
            [1 << bit for bit in range(low, high)] for low, high in pairwise(boundaries)
        ]


@dataclass(frozen=True)
class _PackedCounters:
    """The 64 per-bit weight sums of a fingerprint, packed into lanes of ``width`` bits across ``width`` longs."""

    width: int

    @classmethod
    def holding(cls, max_total: int) -> _PackedCounters:
        return cls(16 if max_total < 1 << 14 else 32)

    @property
    def _ones(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.width))

    def increments(self) -> list[str]:
        return [
            f"(shiftrightunsigned(shingle, {k}) & {self._ones}L) * weight"
            for k in range(self.width)
        ]

    def fingerprint(self, sums_expr: str, total_expr: str) -> str:
        """Build the fingerprint SQL, biasing each lane of ``sums_expr`` so a high bit is set if it exceeds half of ``total_expr``."""
        high_bit = self.width - 2
        bits_expr = f"transform({sums_expr}, (packed, k) -> shiftleft(shiftright(packed + lift, {high_bit}) & {self._ones}L, k))"
        bias_expr = (
            f"({(1 << high_bit) - 1} - shiftright({total_expr}, 1)) * {self._ones}L"
        )
        return let(
            "lift",
            bias_expr,
            f"aggregate({bits_expr}, 0L, (so_far, own) -> so_far | own)",
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Find the best-matching window per document and leaked item (``item_id``, ``text``), preferring the earliest on ties.

    Returns ``doc_id``, ``item_id``, ``first_word`` (zero-based), ``n_words`` and ``similarity``. Words are
    lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.

    Documents and items whose text is null or shorter than one shingle never match. Null ids are preserved, and
    duplicate rows are reported once. Other columns are ignored. The result is empty if either input table
    is empty.
    """
    return _find_matches(docs, items, config).drop("content_key")


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity`` for each ``doc_id``."""
    leaks_and_docs = find_leaks(docs, items, config).unionByName(
        docs.select(document_id()), allowMissingColumns=True
    )
    sort_key = F.when(
        F.col("similarity").isNotNull(), F.struct(-F.col("similarity"), "item_id")
    )
    return leaks_and_docs.groupBy("doc_id").agg(
        (F.count("similarity") > 0).alias("contaminated"),
        F.count("similarity").alias("n_items"),
        F.min_by("item_id", sort_key).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving all columns."""
    return exclude_rows(docs, _find_matches(docs, items, config), content_key("text"))


def join_similar_fingerprints(
    windows: DataFrame,
    items: DataFrame,
    config: SimHashConfig,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Join each window once to every item of the same ``size`` whose ``item_print`` is within the Hamming radius."""
    blocks = config.block_masks()
    max_bit_flips = config.radius // config.blocks
    masks = [_to_long_literal(sum(bits)) for bits in blocks]
    variants = (
        f"struct({mask} AS mask, {_to_long_literal(sum(flipped))} AS flipped)"
        for mask, bits in zip(masks, blocks)
        for n_flips in range(max_bit_flips + 1)
        for flipped in combinations(bits, n_flips)
    )
    index = items.selectExpr("*", f"inline(array({', '.join(variants)}))")
    index = materialize_fn(
        index.selectExpr("*", "(item_print & mask) ^ flipped AS value").drop("flipped")
    )
    probes = windows.selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
    block_matches = probes.selectExpr("*", "fingerprint & mask AS value").join(
        broadcast_table_if_small(index, NARROW_ROWS), ["size", "mask", "value"]
    )
    # A pair can match on several blocks. Deduplicate by keeping only the first matching block.
    first_block_cases = " ".join(
        f"WHEN bit_count((fingerprint ^ item_print) & {mask}) <= {max_bit_flips} THEN {mask}"
        for mask in masks
    )
    similar_pairs = block_matches.filter(
        f"bit_count(fingerprint ^ item_print) <= {config.radius} AND mask = CASE {first_block_cases} END"
    )
    return similar_pairs.drop("mask", "value")


def _find_matches(
    docs: DataFrame, items: DataFrame, config: SimHashConfig
) -> DataFrame:
    spark = docs.sparkSession
    with scratch(spark, "decontamination") as materialize_fn:
        bags = materialize_fn(_build_item_bags(items, config))
        # The collect is small: a benchmark of n words has fewer than sqrt(2n) distinct item sizes.
        item_totals = bags.groupBy("item").agg(
            F.expr("sum(count) AS size"), F.expr("sum(count * weight) AS weight")
        )
        min_weight_by_size = dict(item_totals.groupBy("size").min("weight").collect())
        if not (sizes := sorted(min_weight_by_size)):
            return (
                spark.range(0)
                .select(F.from_json(F.lit("{}"), MATCHES_SCHEMA).alias("match"))
                .select("match.*")
            )
        stride = max(2 * sizes[-1], 64)
        counters = _PackedCounters.holding(FULL_WEIGHT * (stride + sizes[-1]))
        weights = materialize_fn(bags.select("shingle", "weight").distinct())

        # A match shares a weight of at least threshold * item weight, which gives a lower bound on shared shingles.
        min_shingles = math.ceil(
            config.threshold * min(min_weight_by_size.values()) / FULL_WEIGHT - 1e-9
        )
        doc_segments = materialize_fn(
            _find_candidate_segments(
                docs,
                _build_bloom_filter_expr(weights),
                min_shingles,
                sizes[-1],
                stride,
                config,
            )
        )
        segments = materialize_fn(doc_segments.select("segment", "shingles").distinct())
        windows = _compute_window_fingerprints(
            segments, weights, sizes, stride, counters, config
        )
        candidates = materialize_fn(
            join_similar_fingerprints(
                windows,
                _compute_item_fingerprints(bags, counters),
                config,
                materialize_fn,
            )
        )
        matches = join_skewed(
            doc_segments.drop("shingles"),
            _verify_candidates(candidates, segments, bags, config),
            ["segment"],
        ).select(
            "doc_id",
            "content_key",
            "item_id",
            (F.col("first") + F.col("start")).alias("first_word"),
            (F.col("length") + config.shingle_words - 1).alias("n_words"),
            "similarity",
        )
        order_by = [F.desc("similarity"), "first_word", "n_words"]
        return materialize(
            top_n_by_key(
                matches, ["doc_id", "content_key", "item_id"], order_by, 1
            ).drop("place"),
            "leaks",
        )


def _build_item_bags(items: DataFrame, config: SimHashConfig) -> DataFrame:
    """Compute the ``count`` and ``weight`` of each ``shingle`` in each distinct ``item``."""
    keyed_items = items.select(
        content_key("item_id", "text").alias("item"),
        F.col("item_id").cast("long"),
        "text",
    )
    item_shingles = keyed_items.distinct().withColumn(
        "shingle", F.explode(F.expr(_shingles_expr(config)))
    )
    bags = item_shingles.groupBy("item", "item_id", "shingle").count()
    log2_item_count = F.length(F.bin(F.count("*"))) - 1
    weights = bags.groupBy("shingle").agg(
        F.greatest(FULL_WEIGHT - log2_item_count, F.lit(1)).alias("weight")
    )
    return join_skewed(bags, weights, ["shingle"])


def _compute_item_fingerprints(bags: DataFrame, counters: _PackedCounters) -> DataFrame:
    sums_sql = ", ".join(
        f"sum(count * {increment})" for increment in counters.increments()
    )
    agg_exprs = (
        "int(sum(count)) AS size",
        "sum(count * weight) AS item_weight",
        f"array({sums_sql}) AS sums",
    )
    item_totals = bags.groupBy("item").agg(*map(F.expr, agg_exprs))
    return item_totals.withColumn(
        "item_print", F.expr(counters.fingerprint("sums", "item_weight"))
    ).drop("sums")


def _build_bloom_filter_expr(weights: DataFrame) -> str:
    """Build a Bloom filter predicate that tests ``shingle`` against the benchmark without a join. False positives are possible."""
    n_words = min(1 << weights.count().bit_length(), _MAX_FILTER_WORDS)
    word_index_expr = f"int(shiftright(shingle, 32) & {n_words - 1})"
    mask_expr = "({})".format(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {k}) & 63))" for k in (0, 6, 12)
        )
    )
    words_by_index = dict(
        weights.groupBy(F.expr(word_index_expr))
        .agg(F.expr(f"bit_or({mask_expr})"))
        .collect()
    )
    serialized_filter = ",".join(
        str(words_by_index.get(index, 0)) for index in range(n_words)
    )
    return f"(~CAST(split('{serialized_filter}', ',') AS ARRAY<BIGINT>)[{word_index_expr}] & {mask_expr}) = 0"


def _find_candidate_segments(
    docs: DataFrame,
    bloom_expr: str,
    min_shingles: int,
    max_size: int,
    stride: int,
    config: SimHashConfig,
) -> DataFrame:
    """Return segments where at least ``min_shingles`` shingles pass ``bloom_expr``. Each covers ``stride`` window start positions."""
    segment_expr = f"struct(first AS first, slice(hashes, first + 1, {stride + max_size - 1}) AS shingles)"
    all_segments_expr = (
        f"transform(sequence(0, size(hashes), {stride}), first -> {segment_expr})"
    )
    candidates_expr = f"filter({all_segments_expr}, segment -> size(filter(segment.shingles, shingle -> {bloom_expr})) >= {min_shingles})"
    segments = docs.select(
        document_id(),
        content_key("text"),
        F.inline(F.expr(let("hashes", _shingles_expr(config), candidates_expr))),
    )
    return segments.withColumn("segment", F.xxhash64("shingles"))


def _compute_window_fingerprints(
    segments: DataFrame,
    weights: DataFrame,
    sizes: list[int],
    stride: int,
    counters: _PackedCounters,
    config: SimHashConfig,
) -> DataFrame:
    """Return ``segment``, ``start``, ``size``, ``length``, ``window_weight`` and ``fingerprint`` per candidate window.

    A window is compared with items of the same ``size``; ``length`` is smaller if the text ends first. Shingles
    outside the benchmark get full weight, so a window's fraction of benchmark shingles bounds its similarity from above.
    """
    segment_shingles = segments.select(
        "segment", F.posexplode("shingles").alias("place", "shingle")
    )
    weighted_shingles = join_skewed(
        segment_shingles,
        broadcast_table_if_small(weights, NARROW_ROWS),
        ["shingle"],
        "left",
    ).selectExpr(
        "segment",
        "place",
        "shingle",
        "int(weight IS NOT NULL) AS known",
        f"coalesce(weight, {FULL_WEIGHT}) AS weight",
    )
    sum_exprs = ["known", "weight", *counters.increments()]
    running_window = (
        Window.partitionBy("segment")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = weighted_shingles.select(
        "segment",
        F.array(
            "place", *(F.sum(F.expr(expr)).over(running_window) for expr in sum_exprs)
        ),
    )
    prefix_sums_col = F.array_prepend(
        F.sort_array(F.collect_list("sums")),
        F.array_repeat(F.lit(0), len(sum_exprs) + 1),
    )
    prefix_sums = (
        running_sums.toDF("segment", "sums")
        .groupBy("segment")
        .agg(prefix_sums_col.alias("sums"))
    )

    windows = (
        prefix_sums.selectExpr(
            "*", f"explode(sequence(0, least({stride}, size(sums) - 1) - 1)) AS start"
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")
        .selectExpr("*", "least(size, size(sums) - 1 - start) AS length")
        .selectExpr(
            "segment",
            "start",
            "size",
            "length",
            "sums[start] AS before",
            "sums[start + length] AS after",
        )
        .filter(f"(after[1] - before[1]) / length >= {config.threshold}D")
    )
    # Compute the fingerprint in a separate generator so the code generated for the loop above is small enough to compile.
    fingerprint_expr = counters.fingerprint(
        f"slice(inside, 4, {counters.width})", "inside[2]"
    )
    window_sums_expr = "zip_with(after, before, (high, low) -> high - low)"
    features_expr = f"transform(array({window_sums_expr}), inside -> struct(inside[2] AS window_weight, {fingerprint_expr} AS fingerprint))"
    return windows.selectExpr(
        "segment", "start", "size", "length", f"inline({features_expr})"
    )


def _verify_candidates(
    candidates: DataFrame, segments: DataFrame, bags: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return the candidates whose exact weighted Jaccard ``similarity`` reaches the threshold."""
    pair_keys = ["segment", "start", "length", "item", "item_id", "both"]
    window_shingles = candidates.join(segments, "segment").selectExpr(
        "*",
        "window_weight + item_weight AS both",
        "explode(slice(shingles, start + 1, length)) AS shingle",
    )
    shared_shingles = join_skewed(
        window_shingles,
        broadcast_table_if_small(bags, NARROW_ROWS),
        ["item", "shingle"],
    )
    overlaps = shared_shingles.groupBy(*pair_keys, "shingle").agg(
        F.expr("least(count(*), min(count)) * min(weight) AS shared")
    )
    scored_pairs = overlaps.groupBy(*pair_keys).agg(
        (F.sum("shared") / (F.col("both") - F.sum("shared"))).alias("similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= config.threshold)


def _shingles_expr(config: SimHashConfig) -> str:
    return shingles(terms("text"), config.shingle_words)


def _to_long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL BIGINT literal."""
    return f"{bits - (bits >> 63 << 64)}L"

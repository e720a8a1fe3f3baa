"""Iterative graph algorithms: connected components of subscriptions and PageRank over word co-occurrences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.functions.text import split_words
from wordweir.operators.blocks import Chunk, word_blocks
from wordweir.operators.keyed import join_skewed
from wordweir.session import MaterializeFn, materialize, scratch

DAMPING = 0.85
NEIGHBOURS_PER_ROW = 10_000


def connected_components(edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Link every node directly to its component's minimum node, given edges from ``node`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", 2014). A path graph converges in a logarithmic number of iterations, and the edge count never grows.
    """
    edges = keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = keep(_small_star(_large_star(edges)))
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_root = join_skewed(edges, _get_min_roots(edges), ["node"])
    return with_min_root.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "vertex")
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return vertices.filter((F.col("has_root") == 1) & (F.col("edges") > 1)).isEmpty()


def find_subscription_components(subscriptions: DataFrame) -> DataFrame:
    """Assign each group to its connected component of groups and topics. ``unit`` is its minimum group ID."""
    group_topics = subscriptions.select("group_id", "topic").distinct()
    topic_roots = group_topics.groupBy("topic").agg(F.min("group_id").alias("root"))
    # Linking each group to one representative per topic gives the same components as linking all pairs.
    edges = join_skewed(group_topics, topic_roots, ["topic"]).select(
        F.col("group_id").alias("node"), "root"
    )
    with scratch(subscriptions.sparkSession, "stars") as materialize_temp:
        roots = materialize(
            connected_components(
                edges.filter(F.col("node") != F.col("root")), materialize_temp
            ),
            "units",
        )
    groups = (
        edges.groupBy("node")
        .agg(F.count_if(F.col("node") == F.col("root")).alias("anchored_topics"))
        .join(roots, "node", "left")
        .select(
            F.col("node").alias("group_id"),
            F.coalesce("root", "node").alias("unit"),
            "anchored_topics",
        )
    )
    sizes = groups.groupBy("unit").agg(
        F.count("*").alias("group_count"), F.sum("anchored_topics").alias("topic_count")
    )
    return join_skewed(groups, sizes, ["unit"]).select(
        "group_id", "unit", "group_count", "topic_count"
    )


def compute_cooccurrence_weights(messages: DataFrame) -> DataFrame:
    """Count how often each ``word`` is adjacent to a different ``neighbour``, emitting both edge directions."""
    tokenized = messages.select(
        F.array_remove(split_words("msg_value"), "").alias("words")
    )
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = tokenized.select(
        F.inline(
            F.arrays_zip(
                F.slice("words", 1, num_bigrams), F.slice("words", 2, num_bigrams)
            )
        ).alias("a", "b")
    )
    weights = (
        bigrams.filter(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(F.count("*").alias("weight"))
    )
    return weights.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("word", "neighbour"),
        "weight",
    )


def rank_words(weights: DataFrame, iterations: int) -> DataFrame:
    """Run weighted PageRank on the word co-occurrence graph, as in TextRank (Mihalcea and Tarau, 2004).

    ``weights`` must contain every edge in both directions. Edges are encoded once into cached numeric rows, so
    each iteration shuffles only scores. A high-degree word's neighbours are split across rows to bound row size.
    """
    strength_type = weights.agg(F.sum("weight")).schema[0].dataType
    with scratch(weights.sparkSession, "word-graph") as materialize_temp:
        endpoints = F.array("word", "neighbour").alias("words")
        edges = materialize_temp(weights).select(
            endpoints, F.col("weight").cast("double").alias("value")
        )
        with word_blocks(edges, NEIGHBOURS_PER_ROW) as blocks:
            strengths = blocks.sum_by_word(blocks.chunks, _sum_by_neighbour)
            num_partitions = strengths.getNumPartitions()
            ranks = strengths.mapValues(
                lambda strength: (strength, np.ones(len(strength)))
            )
            for _ in range(iterations):
                contribs = blocks.look_up(
                    blocks.chunks,
                    ranks.mapValues(lambda state: state[1] / state[0]),
                    _sent,
                )
                scores = blocks.sum_by_word(contribs, _sum_by_neighbour).mapValues(
                    lambda total: (1 - DAMPING) + DAMPING * total
                )
                ranks = strengths.join(scores, num_partitions)
            ranks_df = blocks.to_table(ranks.mapValues(np.column_stack), "rank")
            strength = ranks_df["rank"][0].cast(strength_type)
            score = ranks_df["rank"][1]
            return materialize(
                ranks_df.select(
                    "word", strength.alias("strength"), score.alias("score")
                ),
                "word-scores",
            )


def _sent(edges: Chunk, score_per_weight: np.ndarray) -> np.ndarray:
    """Compute each edge's PageRank contribution from its source word."""
    return edges.values * score_per_weight[edges.words[0::2]]


def _sum_by_neighbour(edges: Chunk) -> np.ndarray:
    """Sum edge values by neighbour."""
    return edges._replace(words=edges.words[1::2]).sum_by_word(edges.values)

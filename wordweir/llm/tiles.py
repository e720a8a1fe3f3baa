"""Find connected components within groups that may be far too large for a single task.

Groups are split into blocks of bounded load, and each task compares the rows of a *tile*: one block or a pair of
blocks. It skips pairs that are already connected and emits a spanning forest, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.operators.keyed import join_skewed, top_n_by_key
from wordweir.session import MaterializeFn, broadcast_table_if_small

# Takes a batch and two arrays of row indices, and returns a boolean mask of the pairs that share an edge.
EdgePredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_NUM_PIVOTS = 16


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    has_edge: EdgePredicate,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return edges from ``node`` to a lower ``root`` with the same components as an all-pairs comparison per group.

    ``members`` is a materialized table of ``group``, ``doc_id`` and ``load``, the fraction of a block the row uses.
    ``payloads`` has one row per ``doc_id`` with the columns that ``has_edge`` reads.

    In a large group, every block is first compared with a few pivots. Members connected to the pivot with the most
    edges form the core and need no further comparison with each other, so a group of true duplicates takes linear
    time. Only non-core members are then compared with every block.
    """
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("blocks"))
    large_groups = materialize(group_sizes.filter(F.col("blocks") > 1))
    if large_groups.isEmpty():
        return _build_spanning_forests(
            members.withColumn("tile", F.col("group")),
            F.col("doc_id"),
            payloads,
            has_edge,
        ).drop("group")

    members_with_sizes = join_skewed(
        members, broadcast_table_if_small(large_groups), ["group"], "left"
    )
    large_group_members = members_with_sizes.filter(F.col("blocks").isNotNull())
    assigned_block = _block(F.coalesce("blocks", F.lit(1)))
    pivots = top_n_by_key(large_group_members, ["group"], ["doc_id"], _NUM_PIVOTS).drop(
        "place"
    )
    replicated_pivots = pivots.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_members = members_with_sizes.withColumn("block", assigned_block).unionByName(
        replicated_pivots.filter(F.col("block") != assigned_block)
    )
    initial_edges = materialize(
        _build_spanning_forests(
            block_members.withColumn("tile", F.xxhash64("group", "block")),
            F.col("doc_id"),
            payloads,
            has_edge,
        )
    )
    tiles = _build_non_core_tiles(
        materialize(_mark_core(large_group_members, initial_edges)), materialize
    )
    # Single-block tiles compare all pairs; two-block tiles compare only cross-block pairs.
    side = F.when(F.col("block") == F.col("other"), F.col("doc_id")).otherwise(
        F.col("block")
    )
    return initial_edges.unionByName(
        _build_spanning_forests(tiles, side, payloads, has_edge)
    ).drop("group")


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _mark_core(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Flag members outside their group's core in the ``stray`` column.

    Pivots have the lowest ids in their group, so any tree that contains a pivot is rooted at one.
    """
    core_roots = top_n_by_key(
        forests.groupBy("group", "root").count(),
        ["group"],
        [F.desc("count"), "root"],
        1,
    )
    core_edges = join_skewed(forests, core_roots, ["group", "root"])
    core = core_edges.select(
        "group",
        F.explode(F.array("node", "root")).alias("doc_id"),
        F.lit(True).alias("in_core"),
    )
    flagged_members = members.join(core.distinct(), ["group", "doc_id"], "left")
    return flagged_members.select(
        "group", "doc_id", "load", F.col("in_core").isNull().alias("stray")
    )


def _build_non_core_tiles(
    flagged_members: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Build tiles that pair each non-core block with every block in its group. Non-core blocks are numbered first."""
    is_non_core, load = F.col("stray"), F.col("load")
    block_counts = flagged_members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_non_core, load))).alias("stray_blocks"),
        F.ceil(F.sum(F.when(is_non_core, 0).otherwise(load))).alias("core_blocks"),
    )
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    assignments = join_skewed(
        flagged_members,
        broadcast_table_if_small(materialize(block_counts.filter(non_core_blocks > 0))),
        ["group"],
    ).select(
        "group",
        "doc_id",
        F.when(is_non_core, _block(non_core_blocks))
        .otherwise(non_core_blocks + _block(core_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_non_core, non_core_blocks + core_blocks).otherwise(
                    non_core_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    return assignments.withColumn(
        "tile",
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")),
    )


def _build_spanning_forests(
    tiles: DataFrame, side: Column, payloads: DataFrame, has_edge: EdgePredicate
) -> DataFrame:
    """Within each tile, compare rows from different sides and link each row to the lowest id in its component."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            roots = _find_local_roots(batch, has_edge)
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            ids = batch["doc_id"]
            yield pa.record_batch(
                [
                    batch["group"].take(non_roots),
                    ids.take(non_roots),
                    ids.take(roots[non_roots]),
                ],
                names=output_cols,
            )

    output_cols = ["group", "node", "root"]
    df = tiles.select("tile", "group", "doc_id", side.alias("side")).join(
        payloads, "doc_id"
    )
    df = df.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return df.mapInArrow(
        emit_edges, ", ".join(f"{name} BIGINT" for name in output_cols)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _find_local_roots(batch: pa.RecordBatch, has_edge: EdgePredicate) -> np.ndarray:
    """Return the lowest row index in each row's component.

    Runs union-find vectorized across all tiles in the batch, comparing pairs one row offset at a time.
    """
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    roots = np.arange(len(batch))
    rows = np.arange(len(batch))
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        left = rows[
            (roots[rows] != roots[rows + offset])
            & (sides[rows] != sides[rows + offset])
        ]
        left = left[has_edge(batch, left, left + offset)]
        while len(left := left[roots[left] != roots[left + offset]]):
            endpoint_roots = roots[left], roots[left + offset]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
        offset += 1
    return roots

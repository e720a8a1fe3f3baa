"""Incrementally update token counts after edits without re-encoding the whole text.

Each document has a segment tree. A leaf covers a run of whole pre-tokens, and each node stores its subtree's
character and token counts. An edit re-encodes only the affected leaves and updates their ancestors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweir.llm.tables import document_id, sanitize_text
from wordweir.llm.tokens import (
    Encoder,
    split_batches_by_size,
    read_tokenizer,
    sum_segments,
)

TREES_SCHEMA = (
    "doc_id BIGINT, text STRING, tree BINARY, n_tokens BIGINT, encoded_chars BIGINT"
)
EDITS_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, replacement: STRING>>"

_PIECES_PER_LEAF = 8
# An edited region up to this length is stored as a single leaf. Longer regions are split again.
_LEAF_CHARS = 256
_OUTPUT_BATCH_BYTES = 4 << 20
_CHARS, _TOKENS = 0, 1


class SegmentTree:
    """An array-backed complete binary tree where node ``i`` stores the sums of nodes ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self._width = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from (characters, tokens) rows, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree.replace(0, width - 1, leaves)
        return tree

    @property
    def n_tokens(self) -> int:
        return self.nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and end offsets of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self.nodes.item(1, _CHARS) - 1), 0)
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= (end := start + self.nodes.item(node, _CHARS)):
                node, start = node + 1, end
        return node - self._width, start, start + self.nodes.item(node, _CHARS)

    def replace(self, first_leaf: int, last_leaf: int, leaves: np.ndarray) -> None:
        """Replace ``first_leaf`` through ``last_leaf`` with ``leaves``, rebuilding the tree if they do not fit."""
        low = self._width + first_leaf
        high = self._width + last_leaf + 1
        if len(leaves) > high - low:
            all_leaves = np.concatenate(
                [self.nodes[self._width : low], leaves, self.nodes[high:]]
            )
            rebuilt_tree = self.over(all_leaves[all_leaves[:, _CHARS] > 0])
            self.nodes, self._width = rebuilt_tree.nodes, rebuilt_tree._width
            return
        self.nodes[low:high] = 0
        self.nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            np.add(
                self.nodes[2 * low : 2 * high : 2],
                self.nodes[2 * low + 1 : 2 * high : 2],
                self.nodes[low:high],
            )


class _Document:
    """Mutable state of a ``TREES_SCHEMA`` row while edits are applied."""

    def __init__(self, row: dict, encoder: Encoder):
        self.doc_id = row["doc_id"]
        self.text = row["text"]
        self.encoded_chars = 0
        self.tree = SegmentTree(np.frombuffer(row["tree"], "<i4").reshape(-1, 2).copy())
        self._encoder = encoder

    def edit(self, edit: dict | None) -> None:
        if edit is None or edit["start"] is None:
            return
        start = min(max(edit["start"], 0), len(self.text))
        end = min(start + max(edit["length"] or 0, 0), len(self.text))
        # A leaf boundary depends on one character before it and two after, so it is only reusable if those are unchanged.
        first_leaf, region_start, _ = self.tree.leaf_at(start - 2)
        last_leaf, _, region_end = self.tree.leaf_at(end)
        region = (
            self.text[region_start:start]
            + (edit["replacement"] or "")
            + self.text[end:region_end]
        )
        if len(region) <= _LEAF_CHARS:
            leaves = np.array([[len(region), len(self._encoder.encode_one(region))]])
        else:
            (leaves,) = _compute_leaf_counts(self._encoder, pa.array([region]))
        self.tree.replace(first_leaf, last_leaf, leaves)
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.encoded_chars += len(region)

    def row(self) -> tuple:
        return (
            self.doc_id,
            self.text,
            self.tree.nodes.tobytes(),
            self.tree.n_tokens,
            self.encoded_chars,
        )


def build_trees(docs: DataFrame, *, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text once and return its ``tree`` and ``n_tokens``, ready to be stored or edited.

    Null text is treated as empty. Every row gets a tree, including duplicates and rows with a null id. An
    ``edits`` column of type ``EDITS_TYPE`` is passed through, and other columns are dropped.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    passthrough_cols = (
        ["edits"]
        if dict(docs.dtypes).get("edits") == EDITS_TYPE.lower().replace(" ", "")
        else []
    )

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in split_batches_by_size(batches):
            trees = [
                SegmentTree.over(leaves)
                for leaves in _compute_leaf_counts(encoder, batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    "tree": [tree.nodes.tobytes() for tree in trees],
                    "n_tokens": [tree.n_tokens for tree in trees],
                    "encoded_chars": pc.utf8_length(batch["text"]).cast(pa.int64()),
                    **{name: batch[name] for name in passthrough_cols},
                }
            )

    schema = ", ".join(
        [TREES_SCHEMA, *(f"{name} {EDITS_TYPE}" for name in passthrough_cols)]
    )
    return docs.select(document_id(), sanitize_text(), *passthrough_cols).mapInArrow(
        build_partition_trees, schema
    )


def apply_edits(trees: DataFrame, *, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's array of ``edits`` in order, without a shuffle. Returns trees that can be edited again.

    An edit replaces ``length`` code points at ``start``, a zero-based offset into the text after earlier edits.
    ``n_tokens`` exactly matches a full re-encode; ``encoded_chars`` is the number of characters re-encoded.

    Ranges are clamped to the text. A null length or replacement is treated as empty. A null array, null edit or
    null start is a no-op. Rows are edited independently, and other columns are dropped.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def edit_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        encoder = Encoder(tokenizer_definition)
        for row in _iter_rows(batches):
            document = _Document(row, encoder)
            for edit in row["edits"] or ():
                document.edit(edit)
            yield document

    rows = trees.select("doc_id", "text", "tree", "edits")
    return rows.mapInArrow(
        lambda batches: _to_tree_batches(edit_documents(batches)), TREES_SCHEMA
    )


def apply_edit_log(
    trees: DataFrame, edit_log: DataFrame, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply a log of ``doc_id``, ``sequence``, ``start``, ``length`` and ``replacement`` rows, as in ``apply_edits``.

    Edits are streamed, so there is no limit per document. They are ordered by ``sequence`` (nulls first), then
    by the remaining columns, and duplicate rows are applied once. Edits with no matching document are ignored.
    Identical trees with the same id are deduplicated, and each distinct tree receives all edits for its id.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    edit_cols = ["sequence", "start", "length", "replacement"]

    def edit_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        encoder = Encoder(tokenizer_definition)
        for _, doc_rows in groupby(
            _iter_rows(batches), itemgetter("doc_id", "unnamed")
        ):
            documents: list[_Document] = []
            for row, _ in groupby(doc_rows):
                if row["tree"] is not None:
                    documents.append(_Document(row, encoder))
                else:
                    for document in documents:
                        document.edit(row)
            yield from documents

    edits = edit_log.filter(F.col("doc_id").isNotNull()).select(
        document_id(), *edit_cols
    )
    # Trees with a null id have no edits, so salt them with a hash of their text to avoid partition skew.
    null_id_salt = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    rows = trees.select("doc_id", null_id_salt, "text", "tree").unionByName(
        edits, allowMissingColumns=True
    )
    trees_first_order = [
        "doc_id",
        "unnamed",
        F.asc_nulls_last("text"),
        "tree",
        *edit_cols,
    ]
    rows = rows.repartition("doc_id", "unnamed").sortWithinPartitions(
        *trees_first_order
    )
    return rows.mapInArrow(
        lambda batches: _to_tree_batches(edit_documents(batches)), TREES_SCHEMA
    )


def _compute_leaf_counts(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    pieces, text_offsets = encoder.cut(texts)
    leaf_offsets = np.union1d(np.arange(0, len(pieces), _PIECES_PER_LEAF), text_offsets)
    char_counts = sum_segments(pc.utf8_length(pieces).to_numpy(), leaf_offsets)
    token_counts = sum_segments(encoder.count_pieces(pieces), leaf_offsets)
    return np.split(
        np.column_stack([char_counts, token_counts]),
        np.searchsorted(leaf_offsets, text_offsets[1:-1]),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    )
    return chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _to_tree_batches(documents: Iterable[_Document]) -> Iterator[pa.RecordBatch]:
    long_type = pa.int64()
    schema = pa.schema(
        dict(
            doc_id=long_type,
            text=pa.string(),
            tree=pa.binary(),
            n_tokens=long_type,
            encoded_chars=long_type,
        )
    )
    rows, estimated_bytes = [], 0
    for document in documents:
        rows.append(document.row())
        estimated_bytes += len(document.text) + 256
        if estimated_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema)
            rows, estimated_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)

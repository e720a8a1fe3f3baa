"""Byte-level BPE over Arrow batches, producing the same ids as the underlying tokenizer at a fraction of the cost.

Byte-level BPE never merges across a pre-token boundary. Texts are therefore split at guaranteed boundaries into
*pieces*, about one per word, and only the distinct pieces in each batch are encoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wordweir.llm.tables import document_id, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_BATCH_BYTES = 8 << 20
_PIECES_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer definition, by default from ``TOKENIZER_DIR``.

    The definition is sent to tasks as a JSON string, so executors do not need a copy of the file.
    """
    definition = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    can_span_pieces = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    if config["normalizer"] or can_span_pieces or not uses_standard_split:
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normalizer is supported"
        )
    return definition


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of up to about 8 MiB of ``text``. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        if len(cumulative_bytes):
            byte_offsets = np.linspace(
                0, cumulative_bytes[-1], cumulative_bytes[-1] // _BATCH_BYTES + 2
            )
            row_offsets = np.unique(
                np.searchsorted(cumulative_bytes, byte_offsets, side="right")
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(row_offsets, row_offsets[1:])
            )
    # Python workers are reused across tasks, so release unused buffers to free memory for other stages.
    pa.default_memory_pool().release_unused()


class Encoder:
    """A batch encoder built inside a task from a ``read_tokenizer`` definition. Takes arrays of non-null strings."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_WIDE_SPACE_LEADS] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, returning a flat array of pieces and each text's offsets into it."""
        data, offsets = _strings_to_buffers(texts)
        is_boundary = self._boundaries(data)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return _buffers_to_strings(data, piece_offsets), np.searchsorted(
            piece_offsets, offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of token ids and each text's offsets into it."""
        pieces, offsets = self.cut(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        dict_encoded = pieces.dictionary_encode()
        return (
            self._encode_each(dict_encoded.dictionary)
            .value_lengths()
            .take(dict_encoded.indices)
            .to_numpy()
        )

    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of a single short text."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-token starts, using one character of lookbehind and two of lookahead."""
        prev, curr = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (curr == ord("\n")) & (prev > ord(" ")) & (prev < 0x80)
        is_boundary[1:-1] |= (
            ((curr == ord(".")) | (curr == ord(",")))
            & (prev >= ord("a"))
            & (prev <= ord("z"))
        )
        is_boundary[:-2] |= (prev == ord(" ")) & self._starts_word[curr]
        return is_boundary

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        Adjacent pieces separated by a pre-token boundary are encoded in one tokenizer call. Token byte lengths
        are then used to find where each piece ends.
        """
        data, offsets = _strings_to_buffers(pieces)
        is_chunk_start = ~self._boundaries(data)[offsets]
        is_chunk_start[::_PIECES_PER_CALL] = is_chunk_start[-1] = True
        # A boundary is only guaranteed if both lookahead characters are in the same chunk.
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        chunks = _buffers_to_strings(data, offsets[is_chunk_start]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self.encode_one, chunks)), self.id_type
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets."""
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[offsets]
    )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, without a shuffle. Null text counts as zero tokens."""
    definition = read_tokenizer(tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in split_batches_by_size(batches):
            pieces, offsets = encoder.cut(batch["text"])
            counts = sum_segments(encoder.count_pieces(pieces), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    return docs.select(document_id(), sanitize_text()).mapInArrow(
        count_batch_tokens, "doc_id BIGINT, n_tokens BIGINT"
    )


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and each string's offsets into it."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(large_strings.buffers()[1], np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(large_strings.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )

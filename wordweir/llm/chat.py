"""Render conversations into training text and loss spans using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordweir.llm.tables import sanitize_text
from wordweir.llm.templates import RenderBuffer, compile_template

DEFAULT_TEMPLATE = """
{%- for message in messages -%}
    <turn><role>{{ message.role }}</role>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ '</turn>' + '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<turn><role>assistant</role>{% endif -%}
"""
DEFAULT_CONTROL_STRINGS = ("<turn>", "</turn>", "<role>", "</role>")

_NUMBER, _TEXT = pa.int64(), pa.string()
_SPANS_TYPE = pa.list_(pa.struct({"start": _NUMBER, "end": _NUMBER}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "first_turn": _NUMBER,
        "n_turns": _NUMBER,
        "text": _TEXT,
        "loss_spans": _SPANS_TYPE,
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "n_turns": _NUMBER,
        "turns_sha256": _TEXT,
        "loss_chars": _NUMBER,
        "loss_sha256": _TEXT,
        "formatted_chars": _NUMBER,
    }
)
# Conversations are partitioned into blocks of 256 turn numbers, which separate tasks can render.
_BLOCK_BITS = 8
_OUTPUT_BATCH_BYTES = 4 << 20
_DEFAULT_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control string."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise ValueError(
            "a control string needs two characters or more, and no backslash"
        )
    prefix_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    ]
    pattern = re.compile("|".join([r"\\", *prefix_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from ``make_escaper``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    *,
    control_strings: Sequence[str] = DEFAULT_CONTROL_STRINGS,
    constants: Mapping[str, Any] | None = None,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. See ``templates`` for the template syntax.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``text`` and ``loss_spans``, the half-open ranges of code
    points in ``text`` that the template marks as generated. A conversation usually produces one row. Long ones
    are split at turn boundaries, after ``part_chars`` characters and at every 256th turn number, and rendered
    in parallel. Concatenating the parts in ``first_turn`` order gives the full text.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    template_constants = {"add_generation_prompt": False, **(constants or {})}
    compiled_template = compile_template(
        template, template_constants, make_escaper(control_strings)
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), block_rows in groupby(rows, itemgetter(0, 1)):
            *_, first_turn, block_end, total_turns = next(block_rows)
            buffer = RenderBuffer()
            if first_turn == 0:
                compiled_template.opening((), buffer)
            for position, (_, _, role, text, *_) in enumerate(
                block_rows, first_turn + 1
            ):
                compiled_template.turn(
                    (role, text, position, position == 1, position == total_turns),
                    buffer,
                )
                if position == total_turns:
                    compiled_template.closing((), buffer)
                if position == block_end or buffer.length >= part_chars:
                    yield conv_id, first_turn, position - first_turn, "".join(
                        buffer.pieces
                    ), buffer.spans
                    first_turn, buffer = position, RenderBuffer()

    block_keys = ["conv_id", "block"]
    turn_rows = turns.select(
        F.col("conv_id").cast("long"),
        F.shiftright(F.col("turn").cast("long"), _BLOCK_BITS).alias("block"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    # Prepend a header row to each block with the block's offsets within its conversation.
    conv_window = Window.partitionBy("conv_id")
    end_offset = F.sum("count").over(conv_window.orderBy(F.asc_nulls_last("block")))
    offset_cols = {
        "first": end_offset - F.col("count"),
        "end": end_offset,
        "total": F.sum("count").over(conv_window),
    }
    header_rows = (
        turn_rows.groupBy(*block_keys).count().withColumns(offset_cols).drop("count")
    )
    sorted_rows = (
        turn_rows.unionByName(header_rows, allowMissingColumns=True)
        .repartition(*block_keys)
        .sortWithinPartitions(
            *block_keys,
            F.asc_nulls_last("total"),
            F.asc_nulls_last("turn"),
            "role",
            "text",
        )
    )
    return _map_rows(
        sorted_rows.select(*block_keys, "role", "text", "first", "end", "total"),
        render_partition,
        _PARTS_SCHEMA,
    )


def audit_formatting(parts: DataFrame) -> DataFrame:
    """Parse default-template output back into turns and compute checksums to compare with the source.

    Returns per conversation: ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``.
    SHA-256 is sequential, so all parts of a conversation are streamed through one task.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conv_parts:
                formatted_chars += len(text)
                for role, content in _DEFAULT_TURN_PATTERN.findall(text):
                    turns_hash.update(
                        f"{unescape(role)}\n{unescape(content)}\n".encode()
                    )
                    n_turns += 1
                for span in spans:
                    generated_text = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(generated_text.encode())
                    loss_chars += len(generated_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        compute_digests,
        _DIGESTS_SCHEMA,
    )


def _map_rows(
    df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through ``step`` as tuples and emit the results in size-bounded Arrow batches."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, estimated_bytes = [], 0
        for result in step(
            chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
        ):
            results.append(result)
            estimated_bytes += sum(
                len(value) if isinstance(value, str) else 64 for value in result
            )
            if estimated_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.record_batch(list(zip(*results)), schema)
                results, estimated_bytes = [], 0
        if results:
            yield pa.record_batch(list(zip(*results)), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))

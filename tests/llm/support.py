"""Test helpers for synthetic text, edge-case rows and the reference tokenizer."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df
from wordweir.llm.tables import SCHEMAS
from wordweir.llm.tokens import read_tokenizer

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, label INT"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "x row identity content_key score kept place count value words terms path label group shingle shingles segment "
    "first start tree edits n_tokens n_words scopes block total clean found gaps k c rows"
).split()

_SYLLABLES = "ba de ki lo mu na re si to vu wen gal".split()
WORDS = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
][:4000]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 10) for rank in range(len(WORDS))))


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    words = rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words)
    parts = []
    for start in range(0, num_words, 12):
        parts += [
            " ".join(words[start : start + 12]).capitalize(),
            ".",
            rng.choice("  \n"),
        ]
    return "".join(parts[:-1])


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, a very long word, duplicate rows and a duplicate ID."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        generate_text(rng, 60_000),
        "z" * 20_000,
        "naïve 漢字 😀\u00a0x\x00y <|endoftext|>",
    ]
    duplicate_id_rows = [
        (-20, duplicate_text),
        (-20, duplicate_text),
        (-21, generate_text(rng, 30)),
        (-21, generate_text(rng, 31)),
    ]
    return [
        *zip(range(-10, 0), texts),
        *duplicate_id_rows,
        (None, generate_text(rng, 32)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with null language and source, plus extra columns with conflicting names."""
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return with_conflicting_columns(create_df(spark, rows, SCHEMAS["documents"]))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def encode(text: str | None) -> list[int]:
    """Return the reference token IDs for the full text."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())

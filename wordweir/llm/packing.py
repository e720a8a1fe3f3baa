"""Build training batches from length buckets, with boundaries chosen to minimize padding."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.llm.tokens import count_tokens, sum_segments
from wordweir.operators.ordered import running
from wordweir.session import materialize

# Compute row numbers over 4,096 ranges of a 64-bit hash so that no task sorts an entire bucket.
_HASH_BLOCKS = (52,)


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split documents into sequences and assign each to a batch. Returns one row per sequence.

    A document's length includes one EOS token. Documents longer than ``max_length`` are split rather than
    truncated. The output has ``doc_id``, ``first_token`` and ``n_tokens``, which identify the sequence's token
    span, plus the columns added by ``assign_batches``.

    Null or empty text produces a sequence containing only the EOS token. Duplicate rows and rows with a null id
    are all assigned. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must lie between 1 and the token budget")
    token_counts = materialize(count_tokens(docs, tokenizer_path), "token-counts")
    start_offsets = F.explode(
        F.sequence(F.lit(0).cast("long"), "n_tokens", F.lit(max_length))
    )
    sequences = token_counts.select(
        "doc_id", start_offsets.alias("first_token"), "n_tokens"
    ).withColumn(
        "n_tokens",
        F.least(F.col("n_tokens") + 1 - F.col("first_token"), F.lit(max_length)),
    )
    return assign_batches(sequences, buckets, token_budget, seed)


def assign_batches(
    sequences: DataFrame, buckets: int, token_budget: int, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to sequences of 1 to ``token_budget`` tokens.

    Each batch holds as many padded sequences from one bucket as fit the budget; only a bucket's last batch may
    be partial. Sequences are assigned in a deterministic random order based only on their ids and ``seed``.
    """
    # Clamp lengths over the budget into a single bin to bound the histogram size.
    length = F.least(F.greatest("n_tokens", F.lit(0)), F.lit(token_budget + 1))
    lengths, counts = (
        np.array(sorted(sequences.groupBy(length).count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    if ((lengths < 1) | (lengths > token_budget)).any():
        raise ValueError("every sequence must have between 1 and token_budget tokens")
    boundaries = compute_bucket_boundaries(lengths, counts, buckets)
    bucket_sizes = sum_segments(
        counts, np.searchsorted(lengths, [0, *boundaries], side="right")
    ).tolist()
    batch_sizes = [token_budget // bound for bound in boundaries]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // batch_size)
            for count, batch_size in zip(bucket_sizes, batch_sizes)
        ),
    ]

    bucketed = sequences.select(
        "doc_id",
        "first_token",
        "n_tokens",
        F.size(
            F.filter(
                _to_long_array_literal(boundaries),
                lambda bound: bound < F.col("n_tokens"),
            )
        ).alias("bucket"),
        F.xxhash64(F.lit(seed), "doc_id", "first_token", "n_tokens").alias("draw"),
        F.lit(1).cast("long").alias("place"),
    )
    ranked = running(
        bucketed,
        ["bucket"],
        "draw",
        {"place": F.sum},
        blocks=_HASH_BLOCKS,
        ties=["doc_id"],
    )
    bucket, rank = F.col("bucket"), F.col("place") - 1
    batch_size = _to_long_array_literal(batch_sizes)[bucket]
    return ranked.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "bucket",
        _to_long_array_literal(boundaries)[bucket].alias("padded_length"),
        (
            _to_long_array_literal(batch_offsets)[bucket]
            + F.call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )


def fill_batches(
    assignments: DataFrame, records: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build one row per batch from the ``pack_documents`` and ``records.read_records`` output for the same documents.

    ``ids`` is a matrix of little-endian uint32 values with one row of ``padded_length`` per entry in ``doc_ids``.
    ``lengths`` gives each row's token count before padding. Document ids must be unique.
    """
    token_ids = F.substring(
        "ids",
        (4 * F.col("first_token") + 1).cast("int"),
        (4 * F.col("n_tokens")).cast("int"),
    )
    padded = F.rpad(
        token_ids,
        (4 * F.col("padded_length")).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    sequences = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded.alias("ids")))
    )
    batches = assignments.join(records.select("doc_id", "ids"), "doc_id").groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(sequences.alias("sequences")).selectExpr(
        "batch_id",
        "padded_length",
        "sequences.doc_id AS doc_ids",
        "sequences.n_tokens AS lengths",
        "aggregate(sequences.ids, X'', (matrix, row) -> concat(matrix, row)) AS ids",
    )


def compute_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return at most ``buckets`` upper bounds that minimize padding for a histogram of ascending lengths.

    Uses dynamic programming: ``cost[j]`` is the minimum padded token count for the first ``j`` lengths, and each
    pass allows one more bucket. The optimal start of the last bucket is non-decreasing in ``j``, so each pass
    can use divide and conquer.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    prefix_sums = np.cumulative_sum(counts, dtype=np.int64, include_initial=True)
    cost = prefix_sums * np.append(0, lengths)
    backpointers = [np.zeros_like(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        best_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            lo, hi, min_start, max_start = stack.pop()
            if lo <= hi:
                end = (lo + hi) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                best_cost[end], best_start[end] = (
                    totals.min(),
                    min_start + totals.argmin(),
                )
                stack += [
                    (lo, end - 1, min_start, best_start[end]),
                    (end + 1, hi, best_start[end], max_start),
                ]
        cost = best_cost
        backpointers.append(best_start)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _to_long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")

"""Running word totals across batches, and the reports derived from them.

These operators use per-batch counts rather than individual occurrences. However frequent a word is, its window
holds at most one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweir.operators.counts import DEFAULT_TOP_N, top_words
from wordweir.operators.keyed import reduce_by_key
from wordweir.session import broadcast_if_small

_POWERS_OF_TEN = [10**exponent for exponent in range(1, 19)]


def compute_total_changes(
    counts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the count ``added`` and the running total before and after it, per topic, batch and word.

    ``counts`` holds each word's total in a row with a null ``batch_id``, plus its counts in the latest batches.
    These are subtracted from the total in reverse order, so older batches are not needed. ``num_partitions`` sets
    the number of shuffle partitions.
    """
    repartitioned = (
        counts.repartition(num_partitions, "word", "topic")
        if num_partitions
        else counts.repartition("word", "topic")
    )
    batch_id = F.col("batch_id")
    desc_window = Window.partitionBy("word", "topic").orderBy(
        batch_id.desc_nulls_first()
    )
    signed_count = F.when(batch_id.isNull(), F.col("cnt")).otherwise(-F.col("cnt"))
    # The sort makes a batch's partial counts adjacent. Grouping them first would buffer nearly every row twice more.
    with_totals = repartitioned.withColumns(
        {
            "added": F.sum("cnt").over(
                desc_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "before": F.sum(signed_count).over(
                desc_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "is_last_share": ~F.lead(batch_id).over(desc_window).eqNullSafe(batch_id),
        }
    )
    return with_totals.filter(batch_id.isNotNull() & F.col("is_last_share")).selectExpr(
        "topic",
        "batch_id",
        "word",
        "added",
        "nullifzero(before) AS old_cnt",
        "before + added AS cnt",
    )


def forward_fill_totals(changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Forward-fill each total across its topic's ``batches`` until it next changes."""
    # Renumber batches consecutively so that idle periods generate no rows.
    topic_window = Window.partitionBy("topic")
    numbered_batches = broadcast_if_small(
        batches.withColumns(
            {
                "step": F.row_number().over(topic_window.orderBy("batch_id")),
                "steps": F.count("*").over(topic_window),
            }
        )
    )
    next_change = F.lead("step").over(
        Window.partitionBy("word", "topic").orderBy("step")
    )
    return (
        changes.join(numbered_batches, ["topic", "batch_id"])
        .withColumn("last_step", F.coalesce(next_change - 1, "steps"))
        .select(
            "topic",
            "word",
            "cnt",
            F.explode(F.sequence("step", "last_step")).alias("step"),
        )
        .join(numbered_batches, ["topic", "step"])
        .select("topic", "batch_id", "word", "cnt")
    )


def leaderboards(
    changes: DataFrame,
    batches: DataFrame,
    previous_leaderboards: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each topic's ``top_n`` words by running total after each of its ``batches``.

    Totals never decrease, so each leaderboard follows from the previous one and the highest totals updated in the
    batch. These few candidates are found in parallel; only carrying the leaderboard across batches is sequential.
    ``previous_leaderboards`` holds the leaderboards from before ``changes``, starting with the last unaffected one.
    """
    candidates = top_words(changes, ["topic", "batch_id"], top_n)
    candidates = candidates.unionByName(
        previous_leaderboards.select(*candidates.columns)
    )
    batch_end_marker = {"place": F.lit(top_n + 1), "cnt": F.lit(0)}
    sorted_updates = (
        candidates.unionByName(
            batches.withColumns(batch_end_marker), allowMissingColumns=True
        )
        .repartition("topic")
        .sortWithinPartitions("topic", "batch_id", "place")
    )

    def update_leaderboards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_topic, leaderboard = None, {}
        for record_batch in record_batches:
            columns = [
                values.to_numpy(zero_copy_only=False).tolist()
                for values in record_batch.columns
            ]
            output_rows = []
            for topic, batch_id, candidate_rank, word, total in zip(*columns):
                if topic != current_topic:
                    current_topic, leaderboard = topic, {}
                if candidate_rank <= top_n:
                    leaderboard[word] = max(total, leaderboard.get(word, 0))
                else:
                    leaderboard = dict(
                        sorted(
                            leaderboard.items(), key=lambda entry: (-entry[1], entry[0])
                        )[:top_n]
                    )
                    output_rows += [
                        (topic, batch_id, rank, *entry)
                        for rank, entry in enumerate(leaderboard.items(), 1)
                    ]
            if output_rows:
                yield pa.record_batch(
                    list(zip(*output_rows)), schema=record_batch.schema
                )

    return sorted_updates.mapInArrow(update_leaderboards, sorted_updates.schema)


def find_threshold_crossings(changes: DataFrame) -> DataFrame:
    """Return one row for each power of ten, starting at 10, that a running total reaches or crosses."""
    has_more_digits = F.length(F.col("cnt").cast("string")) > F.length(
        F.zeroifnull("old_cnt").cast("string")
    )
    thresholds = F.array(*(F.lit(power).cast("long") for power in _POWERS_OF_TEN))
    return (
        changes.filter(has_more_digits)
        .withColumn("threshold", F.explode(thresholds))
        .filter(
            (F.col("threshold") > F.zeroifnull("old_cnt"))
            & (F.col("threshold") <= F.col("cnt"))
        )
        .select("topic", "word", "threshold", "batch_id", "cnt")
    )


def merge_sessions(sessions: DataFrame, idle_batches: int) -> DataFrame:
    """Merge a word's sessions (``first_batch_id``, ``last_batch_id``, ``cnt``) at most ``idle_batches`` apart."""
    word_window = Window.partitionBy("word").orderBy("first_batch_id", "last_batch_id")
    previous_end = F.max("last_batch_id").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_batch_id") - previous_end > idle_batches, F.lit(True)
    )
    sessionized = sessions.withColumn(
        "start", F.when(is_new_session, F.col("first_batch_id"))
    ).select(
        "word",
        F.max("start").over(word_window).alias("first_batch_id"),
        "last_batch_id",
        "cnt",
    )
    return reduce_by_key(
        sessionized, ["word", "first_batch_id"], last_batch_id=F.max, cnt=F.sum
    )

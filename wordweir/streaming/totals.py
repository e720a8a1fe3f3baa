"""Running word totals per batch, and the reports derived from them.

The totals are kept in Spark's state store. Each trigger receives only the totals of the words it updated, and
derives the total after each of its batches from them. A late message therefore revises only the words it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.functions.text import split_words
from wordweir.operators.counts import DEFAULT_TOP_N
from wordweir.operators.keyed import (
    make_key_filter,
    make_upsert_merge,
    reduce_by_key,
    make_reducer,
    top_n_by_key,
)
from wordweir.operators.running import (
    forward_fill_totals,
    leaderboards,
    find_threshold_crossings,
    compute_total_changes,
)
from wordweir.session import alongside, cached, compute_num_partitions
from wordweir.sinks.preview import ShowFn, show_leaderboards
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import LONG_INTERVAL
from wordweir.streaming.outputs import Output
from wordweir.streaming.stateful import StatefulJob

# A stream's partition count cannot change, so a large trigger's counts are repartitioned into tasks of this size.
COUNTS_PER_TASK = 500_000

_WORD = ["topic", "word"]
_BATCH = ["topic", "batch_id"]
_BATCH_WORD = [*_BATCH, "word"]
_ALERT = [*_WORD, "threshold"]


def _count_words(messages: DataFrame, topic: Column) -> DataFrame:
    """Count words per topic and batch. A message without words counts as a null word so its batch is recorded."""
    words = messages.select(
        topic.alias("topic"),
        "batch_id",
        F.explode_outer(split_words("msg_value")).alias("word"),
    )
    return words.groupBy(*_BATCH_WORD).agg(F.count("*").alias("cnt"))


# Merging with max is safe because a revision never decreases a row's counts.
CHANGES = Table(
    "changes",
    "topic STRING, batch_id BIGINT, word STRING, added BIGINT, old_cnt BIGINT, cnt BIGINT",
    merge=make_reducer(_BATCH_WORD, added=F.max, old_cnt=F.max, cnt=F.max),
    sort_by=("batch_id",),
)


class Revision:
    """The changes one trigger made to the totals, computed from the ``size`` rows in ``updates``.

    ``changes`` holds the ``CHANGES`` rows for the trigger's words from its earliest batch, ``min_batch_id``, onward.
    ``replaced`` holds the previous versions of those rows.
    """

    def __init__(
        self,
        updates: DataFrame,
        size: int,
        min_batch_id: int,
        totals: Table,
        transaction: Transaction,
    ):
        self.since = min_batch_id
        self._emitted = updates
        self._totals = totals
        self._transaction = transaction
        self.is_first = not transaction.has(CHANGES)
        self.replaced = self.read(
            CHANGES,
            lambda df: make_key_filter(updates.select(*_WORD))(
                df.filter(self.is_revised)
            ),
        )
        previous_counts = self.replaced.select(
            *_BATCH_WORD, F.col("added").alias("cnt")
        )
        if not self.is_first and size > COUNTS_PER_TASK:
            # Small triggers skip this extra pass to keep up with the trigger interval.
            size += previous_counts.count()
        num_partitions = compute_num_partitions(
            updates.sparkSession, size, COUNTS_PER_TASK
        )
        changes = compute_total_changes(
            updates.unionByName(previous_counts), num_partitions
        )
        self.changes = transaction.append(CHANGES, changes).dropna(subset="word")

    @property
    def is_revised(self) -> Column:
        return F.col("batch_id") >= self.since

    @cached_property
    def of_own_topics(self) -> Callable[[DataFrame], DataFrame]:
        """A filter that keeps only rows for topics with messages in this trigger."""
        return make_key_filter(self._emitted.select("topic"))

    def read(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table with ``filter_fn`` applied. A job's first trigger has no rows to exclude and skips it."""
        return self._transaction.read(table, None if self.is_first else filter_fn)

    def recent_changes(self) -> DataFrame:
        """Return the ``CHANGES`` rows for all words in the trigger's topics, from its earliest batch onward."""
        return self.read(CHANGES, self._recent)

    def batches(self) -> DataFrame:
        """Return the non-empty batches of the trigger's topics, from its earliest batch onward."""
        unmerged = Table(CHANGES.name, "topic STRING, batch_id BIGINT")
        return self.read(unmerged, self._recent).distinct()

    def totals(self) -> DataFrame:
        """Return the latest totals for all words in the trigger's topics."""
        return self.read(self._totals, lambda df: self.of_own_topics(df)).drop(
            "version"
        )

    def _recent(self, df: DataFrame) -> DataFrame:
        return self.of_own_topics(df.filter(self.is_revised))


@dataclass(frozen=True)
class Report:
    """An upsert table with a ``version`` column, and a function that builds the rows to upsert for a revision."""

    table: Table
    rows: Callable[[Revision], DataFrame]


def _build_leaderboard_updates(revision: Revision) -> DataFrame:
    """Recompute leaderboards from the revised words, reusing the existing leaderboards for unchanged words."""

    def filter_leaderboards(df: DataFrame) -> DataFrame:
        topic_rows = revision.of_own_topics(df)
        newest_first = [F.desc("batch_id"), F.desc("version"), "place"]
        baseline = top_n_by_key(
            topic_rows.filter(~revision.is_revised),
            ["topic"],
            newest_first,
            DEFAULT_TOP_N,
            "age",
        ).drop("age")
        return topic_rows.filter(revision.is_revised).unionByName(baseline)

    return leaderboards(
        revision.changes,
        revision.batches(),
        revision.read(LEADERBOARDS.table, filter_leaderboards),
    )


def _build_alert_updates(revision: Revision) -> DataFrame:
    """Build new alerts. An existing alert is rewritten, as a ``correction``, only if late data changed it."""
    previous_alerts = find_threshold_crossings(revision.replaced).select(
        *_ALERT, F.struct("batch_id", "cnt").alias("raised")
    )
    alerts = find_threshold_crossings(revision.changes).join(
        previous_alerts, _ALERT, "left"
    )
    is_new_or_changed = ~F.col("raised").eqNullSafe(F.struct("batch_id", "cnt"))
    return alerts.filter(is_new_or_changed).withColumn(
        "correction", F.col("raised").isNotNull()
    )


def _build_snapshot_updates(revision: Revision) -> DataFrame:
    changes = revision.recent_changes().dropna(subset="word")
    totals_with_reversals = revision.totals().unionByName(
        changes.select(*_WORD, (-F.col("added")).alias("cnt"))
    )
    baseline = reduce_by_key(totals_with_reversals, _WORD, cnt=F.sum).filter(
        F.col("cnt") > 0
    )
    baseline_batch_id = F.lit(revision.since - 1).cast("long")
    batches = (
        revision.batches()
        .union(revision.batches().select("topic", baseline_batch_id))
        .distinct()
    )
    totals = changes.select(*_BATCH_WORD, "cnt").unionByName(
        baseline.withColumn("batch_id", baseline_batch_id)
    )
    return forward_fill_totals(totals, batches).filter(revision.is_revised)


def _make_upsert_table(name: str, schema: str, keys: Sequence[str]) -> Table:
    return Table(
        name, f"topic STRING, {schema}, version BIGINT", merge=make_upsert_merge(keys)
    )


# Each topic's ten highest totals after every batch.
LEADERBOARDS = Report(
    _make_upsert_table(
        "leaderboards",
        "batch_id BIGINT, place INT, word STRING, cnt BIGINT",
        [*_BATCH, "place"],
    ),
    _build_leaderboard_updates,
)
# One alert for each power of ten that a total has reached.
ALERTS = Report(
    _make_upsert_table(
        "alerts",
        "word STRING, threshold BIGINT, batch_id BIGINT, cnt BIGINT, correction BOOLEAN",
        _ALERT,
    ),
    _build_alert_updates,
)
# A full snapshot of the totals after every batch.
SNAPSHOTS = Report(
    _make_upsert_table(
        "snapshots", "batch_id BIGINT, word STRING, cnt BIGINT", _BATCH_WORD
    ),
    _build_snapshot_updates,
)


class RunningTotals(StatefulJob):
    """Maintains per-word totals that never expire. Unless ``per_topic`` is set, all topics are grouped under ''.

    ``show`` receives the ten highest totals after each batch, and again for any batch revised by late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        output: str,
        *,
        per_topic: bool = False,
        interval: int = LONG_INTERVAL,
        reports: Sequence[Report] = (),
        show: ShowFn | None = None,
    ):
        name, topic = (
            ("topic_counts", F.col("topic")) if per_topic else ("counts", F.lit(""))
        )
        table = Table(name, "topic STRING, batch_id BIGINT, word STRING, cnt BIGINT")
        counts = Output(table, lambda messages: _count_words(messages, topic))
        super().__init__(
            spark,
            checkpoint,
            output,
            counts,
            _WORD,
            "topic STRING, word STRING, cnt BIGINT",
            interval,
        )
        self.reports = list(
            dict.fromkeys([*reports, LEADERBOARDS] if show else reports)
        )
        self.show = show
        self._hidden = ["version"] if per_topic else ["version", "topic"]

    def result(self) -> DataFrame:
        return super().result().drop(*self._hidden)

    def changes(self) -> DataFrame:
        """Return the increment (``added``) for each batch and word, with the totals before and after it."""
        return self.tables.read(CHANGES).dropna(subset="word").drop(*self._hidden)

    def totals_after(self, batch_id: int) -> DataFrame:
        """Return the totals of all words seen up to and including the given batch."""
        changes = (
            self.tables.read(CHANGES)
            .filter(F.col("batch_id") <= batch_id)
            .dropna(subset="word")
        )
        return reduce_by_key(changes, _WORD, cnt=F.max).drop(*self._hidden)

    def read(self, report: Report) -> DataFrame:
        """Read one of the job's reports as of the latest commit."""
        return self.tables.read(report.table).drop(*self._hidden)

    def saved_totals(self) -> DataFrame:
        """Read a stopped job's checkpointed totals directly from the state store."""
        if not self.tables.snapshot().has(self._table):
            return self.result()
        state = self.spark.read.format("statestore").load(self._state_checkpoint)
        return state.select("key.*", F.col("value.sum").alias("cnt")).drop(
            *self._hidden
        )

    def track(self, batch_counts: DataFrame) -> DataFrame:
        """Return the union of the updated totals (with a null ``batch_id``) and the counts that updated them."""
        totals = reduce_by_key(batch_counts.dropna(subset="word"), _WORD, cnt=F.sum)
        return totals.unionByName(batch_counts, allowMissingColumns=True)

    def publish(self, updates: DataFrame, transaction: Transaction) -> None:
        version = F.lit(transaction.version)
        with cached(updates):
            # Materializing the cache also commits the state, so do it in one action before any run concurrently.
            size, min_batch_id = updates.agg(F.count("*"), F.min("batch_id")).first()
            totals = updates.filter(F.col("batch_id").isNull()).withColumn(
                "version", version
            )
            with alongside(self.spark, lambda: transaction.append(self._table, totals)):
                revision = Revision(
                    updates, size, min_batch_id, self._table, transaction
                )
                report_updates = {}
            for report in self.reports:
                report_updates[report] = transaction.append(
                    report.table, report.rows(revision).withColumn("version", version)
                )
        transaction.commit()
        if self.show:
            show_leaderboards(
                report_updates[LEADERBOARDS].drop(*self._hidden),
                "totals after batch",
                self.show,
            )

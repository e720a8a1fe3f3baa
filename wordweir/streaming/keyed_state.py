"""Per-key state, updated by a user-defined rule."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wordweir.operators.keyed import Aggregator, make_key_filter, top_n_by_key
from wordweir.sinks.tables import Table, Transaction
from wordweir.streaming.job import LONG_INTERVAL
from wordweir.streaming.outputs import Output
from wordweir.streaming.revising import RevisingJob
from wordweir.streaming.stateful import StatefulJob

# Maximum number of batches per key to collect into one row. Longer histories are folded in chunks.
BATCHES_PER_FOLD = 10_000


@dataclass(frozen=True)
class UpdateRule:
    """Defines how a key's state is computed from its messages.

    ``value`` extracts a value from a message's ``msg_value``. ``update(key, batch_id, values, prev_state)``
    returns the new state as a struct matching ``state_schema``; ``prev_state`` is null for a new key.

    ``combiner`` pre-aggregates multiple values into one of ``value_type``, for example by summing them. The
    rule receives one combined value for each trigger that delivered part of the batch, so a hot key costs
    no more than any other.
    """

    value: Callable[[Column], Column]
    value_type: str
    combiner: Aggregator
    update: Callable[[Column, Column, Column, Column], Column]
    state_schema: str


class KeyedState(RevisingJob):
    """Fold each key's batches into its state in strict batch order, entirely within the JVM.

    A key's latest batch may be incomplete, so its values are stored with the preceding state (``settled``).
    A key's full history is replayed only when it receives late messages for an earlier batch.
    """

    reads = ("msg_key", "msg_value")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: UpdateRule,
        interval: int = LONG_INTERVAL,
    ):
        super().__init__(spark, location, interval)
        self.rule = rule
        self._state_type = StructType.fromDDL(rule.state_schema).simpleString()
        values_schema = (
            f"msg_key STRING, batch_id BIGINT, values ARRAY<{rule.value_type}>"
        )
        self._values = Table("values", values_schema, sort_by=("msg_key",))
        self.pending = Table(
            "pending_values", values_schema, merge=_collect_batch_values
        )
        self._states = Table(
            "states",
            f"{values_schema}, settled {self._state_type}, state {self._state_type}, version BIGINT",
            merge=lambda df: top_n_by_key(
                df, ["msg_key"], [F.desc("version"), F.desc("batch_id")], 1
            ).drop("place"),
            sort_by=("msg_key",),
        )

    def result(self) -> DataFrame:
        """Return one row per key, with its state fields as columns."""
        return self.tables.read(self._states).select("msg_key", "state.*")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = super().narrow(stream_df).where(F.col("msg_key").isNotNull())
        return keyed_df.withColumn("value", self.rule.value(F.col("msg_value"))).drop(
            "msg_value"
        )

    def summarize(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy("msg_key", "batch_id").agg(
            F.array(self.rule.combiner(F.col("value"))).alias("values")
        )

    def revise(
        self, aggregates: DataFrame, batches: range, transaction: Transaction
    ) -> None:
        history = transaction.read(self._values)
        batch_values = transaction.append(self._values, aggregates)
        states = transaction.read(
            self._states, lambda df: make_key_filter(batch_values.select("msg_key"))(df)
        )
        if transaction.has(self._states):
            batch_values, states, batches = _prepare_state_replay(
                batch_values, states, history, batches
            )
        initial_states = states.select("msg_key", "settled")
        chunk_id = F.floor(F.col("batch_id") / BATCHES_PER_FOLD)
        chunks = [batch_values]
        if len(batches) > BATCHES_PER_FOLD:
            chunks = [
                batch_values.where(chunk_id == row[0])
                for row in sorted(batch_values.select(chunk_id).distinct().collect())
            ]
        for chunk in chunks:
            folded_df = self._fold(chunk, initial_states).withColumn(
                "version", F.lit(transaction.version)
            )
            updated_states = transaction.append(self._states, folded_df).select(
                "msg_key", "state"
            )
            initial_states = initial_states.join(
                updated_states, "msg_key", "left_anti"
            ).union(updated_states)

    def _fold(self, batches: DataFrame, states: DataFrame) -> DataFrame:
        def update_state(prev_state: Column, batch: Column) -> Column:
            return self.rule.update(
                F.col("msg_key"), batch["batch_id"], batch["values"], prev_state
            ).cast(self._state_type)

        state_before_latest = F.aggregate(
            F.slice("steps", 1, F.size("steps") - 1), F.col("settled"), update_state
        )
        return (
            batches.groupBy("msg_key")
            .agg(
                F.sort_array(F.collect_list(F.struct("batch_id", "values"))).alias(
                    "steps"
                )
            )
            .join(states.select("msg_key", "settled"), "msg_key", "left")
            .select(
                "msg_key",
                state_before_latest.alias("settled"),
                F.element_at("steps", -1).alias("newest"),
            )
            .select(
                "msg_key",
                "newest.*",
                "settled",
                update_state(F.col("settled"), F.col("newest")).alias("state"),
            )
        )


def _prepare_state_replay(
    new_values: DataFrame, states: DataFrame, history: DataFrame, batch_range: range
) -> tuple[DataFrame, DataFrame, range]:
    """Return the new and replayed batch values, the initial states to fold them into, and their batch range."""
    affected_states = states.join(
        new_values.groupBy("msg_key").agg(F.min("batch_id").alias("oldest_new")),
        "msg_key",
    )
    in_order = F.col("oldest_new") >= F.col("batch_id")
    replay_values = affected_states.where(in_order).select(*new_values.columns)
    if not affected_states.where(~in_order).isEmpty():
        late_key_history = make_key_filter(
            affected_states.where(~in_order).select("msg_key")
        )(history)
        min_batch_id, max_batch_id = late_key_history.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        replay_values = replay_values.unionByName(late_key_history)
        batch_range = range(
            min(min_batch_id, batch_range.start),
            max(max_batch_id + 1, batch_range.stop),
        )
    return (
        _collect_batch_values(new_values.unionByName(replay_values)),
        affected_states.where(in_order),
        batch_range,
    )


def _collect_batch_values(batches: DataFrame) -> DataFrame:
    return batches.groupBy("msg_key", "batch_id").agg(
        F.flatten(F.collect_list("values")).alias("values")
    )


PythonRule = Callable[[tuple, pd.DataFrame, tuple | None], tuple]


class PythonState(StatefulJob):
    """Per-key state for rules that cannot be written as column expressions.

    ``rule(key, pdf, prev_state)`` receives a bounded chunk of a key's ``contributions`` rows and its previous
    state, or None, and returns a tuple matching ``state_schema``. Unlike ``KeyedState``, this job processes
    triggers in delivery order and incurs a Python call for every key in a trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        output: str,
        contributions: Output,
        *,
        key_schema: str,
        state_schema: str,
        rule: PythonRule,
        interval: int = LONG_INTERVAL,
    ):
        self._row_schema = f"{key_schema}, {state_schema}"
        keys = StructType.fromDDL(key_schema).names
        super().__init__(
            spark, checkpoint, output, contributions, keys, self._row_schema, interval
        )
        self.state_schema = state_schema
        self.rule = rule

    def track(self, contributions: DataFrame) -> DataFrame:
        rule = self.rule
        columns = StructType.fromDDL(self._row_schema).names

        def update_state(
            key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            state_value = state.getOption
            for pdf in pdf_iter:
                state_value = rule(key, pdf, state_value)
            state.update(state_value)
            yield pd.DataFrame([(*key, *state_value)], columns=columns)

        return contributions.groupBy(*self.keys).applyInPandasWithState(
            update_state,
            self._row_schema,
            self.state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )

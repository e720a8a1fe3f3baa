"""A multinomial naive Bayes classifier that predicts a message's topic from its words.

The model is a table with one row per word, and scoring joins against it. No vocabulary size limit is needed,
because the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.functions.text import split_words
from wordweir.schemas import MESSAGE_ID_COLUMNS
from wordweir.sinks.tables import Table, TableSet

# ``occurrences`` has one count per topic. The row with a null word stores the message counts instead.
MODEL = Table("topic_model", "word STRING, occurrences ARRAY<BIGINT>")

# Log-probabilities are summed as fixed-point integers so that scores do not depend on summation order.
_SCALE = 1e9

# A word is common if its relative frequency exceeds 1 / COMMON_WORDS, so this also bounds the number of common words.
COMMON_WORDS = 200_000


def train(messages: DataFrame, topics: Sequence[str], location: TableSet) -> None:
    """Count word occurrences for each of ``topics`` and save the counts as a model."""
    tokens = F.array_append(
        F.coalesce(split_words("msg_value"), F.array()), F.lit(None).cast("string")
    )
    words = messages.filter(F.col("topic").isin(list(topics))).select(
        "topic", F.explode(tokens).alias("word")
    )
    occurrences = F.array(*(F.count_if(F.col("topic") == topic) for topic in topics))
    location.publish(
        {MODEL: words.groupBy("word").agg(occurrences.alias("occurrences"))},
        topics=list(topics),
    )


class TopicModel:
    """A model loaded from saved counts, with Laplace (add-one) smoothing over its vocabulary."""

    def __init__(self, location: TableSet):
        snapshot = location.snapshot()
        topics = snapshot.notes["topics"]
        model = snapshot.read(MODEL)
        is_word = F.col("word").isNotNull()
        counts = [F.col("occurrences")[index] for index in range(len(topics))]

        def sum_counts(condition: Column) -> Column:
            return F.array(
                *(F.zeroifnull(F.sum(F.when(condition, count))) for count in counts)
            )

        message_totals, word_totals, self.vocabulary = model.agg(
            sum_counts(~is_word), sum_counts(is_word), F.count("word")
        ).first()
        observed = [i for i, count in enumerate(message_totals) if count]
        self.priors = {
            topics[i]: int(math.log(message_totals[i] / sum(message_totals)) * _SCALE)
            for i in observed
        }
        log_likelihoods = (
            F.ln((counts[i] + 1) / (word_totals[i] + self.vocabulary)) * _SCALE
            for i in observed
        )
        self._weights = model.filter(is_word).select(
            F.xxhash64("word").alias("word_hash"),
            F.array(*log_likelihoods).cast("array<long>").alias("likelihoods"),
            (sum(counts) > sum(word_totals) / COMMON_WORDS).alias("is_common"),
        )

    def predict(self, messages: DataFrame) -> DataFrame:
        """Return ``predicted_topic`` per message, ignoring unknown words. With no known words, use the prior alone."""
        if not self.priors:
            return messages.select(
                *MESSAGE_ID_COLUMNS, F.lit(None).cast("string").alias("predicted_topic")
            )
        topic_scores = []
        for index, (topic, prior) in enumerate(self.priors.items()):
            score = F.zeroifnull(F.sum(F.col("likelihoods")[index])) + prior
            topic_scores.append(
                F.struct(score.alias("score"), F.lit(topic).alias("topic"))
            )
        best_topic = F.array_max(F.array(*topic_scores))["topic"]
        return (
            self._look_up(messages)
            .groupBy(*MESSAGE_ID_COLUMNS)
            .agg(best_topic.alias("predicted_topic"))
        )

    def _look_up(self, messages: DataFrame) -> DataFrame:
        """Join each message's known words to their ``likelihoods``, keeping at least one row per message."""
        words = messages.select(
            *MESSAGE_ID_COLUMNS, F.explode_outer(split_words("msg_value")).alias("word")
        )
        words = words.select(*MESSAGE_ID_COLUMNS, F.xxhash64("word").alias("word_hash"))
        if self.vocabulary <= COMMON_WORDS:
            return words.join(F.broadcast(self._weights), "word_hash", "left")
        # Common words account for most rows and all of the skew, so broadcast them and shuffle only the rare words.
        common = F.broadcast(self._weights.filter("is_common"))
        rare = self._weights.filter("NOT is_common")
        unmatched = words.join(common, "word_hash", "left_anti")
        return words.join(common, "word_hash", "left").unionByName(
            unmatched.join(rare, "word_hash")
        )

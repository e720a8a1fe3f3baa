"""Graph analytics and machine learning queries over words and subscriptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.operators import classifier, graphs, themes
from wordweir.operators.keyed import deduplicate_messages
from wordweir.operators.vocabulary import forecast_vocabulary, compute_vocabulary_curve
from wordweir.plans import sql
from wordweir.plans.running import VOCABULARY_CURVE
from wordweir.session import new_work_path
from wordweir.sinks.tables import TableSet
from wordweir.sources.tables import read_table
from wordweir.streaming.job import LONG_INTERVAL

CENTRALITY_ITERATIONS = 10
THEMES = 8
CLASSIFIED_TOPICS = ["chatter", "notes", "alerts", "lookups"]
TRAINED_UNTIL = datetime.fromisoformat("2025-03-15 00:03:00+00:00")


def migration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subscription graph's connected components: groups and topics that must migrate together."""
    return graphs.find_subscription_components(
        read_table(spark, data_dir, "subscriptions")
    )


MIGRATION_UNITS_SQL = """
    WITH RECURSIVE peers AS (
        SELECT DISTINCT a.group_id, b.group_id AS peer FROM subscriptions a JOIN subscriptions b USING (topic)),
    units(group_id, unit) USING KEY (group_id) AS (
        SELECT DISTINCT group_id, group_id FROM subscriptions
        UNION ALL
        SELECT peer, min(changed.unit)
        FROM units changed JOIN peers USING (group_id) JOIN recurring.units known ON known.group_id = peer
        WHERE changed.unit < known.unit GROUP BY peer)
    SELECT group_id, unit, group_count, topic_count FROM units
    JOIN (SELECT unit, count(DISTINCT group_id) AS group_count, count(DISTINCT topic) AS topic_count
          FROM units JOIN subscriptions USING (group_id) GROUP BY unit) USING (unit)"""


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords with weighted PageRank over the co-occurrence graph of adjacent words."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "msg_value"
    )
    return graphs.rank_words(
        graphs.compute_cooccurrence_weights(messages), CENTRALITY_ITERATIONS
    )


WORD_CENTRALITY_SQL = sql.build_statement(
    f"SELECT * FROM scores_{CENTRALITY_ITERATIONS}",
    sql.MESSAGES_CTE,
    """
    pairs AS (
        SELECT unnest(kept[:-2]) AS a, unnest(kept[2:]) AS b
        FROM (SELECT list_filter(words, lambda word: word <> '') AS kept FROM messages)),
    edges AS MATERIALIZED (
        SELECT a, b, count(*) AS weight FROM (FROM pairs UNION ALL SELECT b, a FROM pairs) WHERE a <> b GROUP BY ALL),
    scores_0 AS (SELECT a AS word, sum(weight)::BIGINT AS strength, 1::DOUBLE AS score FROM edges GROUP BY a)""",
    *(
        f"""
    scores_{iteration + 1} AS (
        SELECT b AS word, sum(weight)::BIGINT AS strength, 0.15 + 0.85 * sum(score * weight / s.strength) AS score
        FROM edges JOIN scores_{iteration} s ON s.word = a GROUP BY b)"""
        for iteration in range(CENTRALITY_ITERATIONS)
    ),
)


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on earlier messages from the four main topics and classify later ones to detect misrouting."""
    log = read_table(spark, data_dir, "message_log").filter(
        F.col("topic").isin(CLASSIFIED_TOPICS)
    )
    is_training = F.col("arrived_at") < F.lit(TRAINED_UNTIL)
    model_tables = TableSet(spark, new_work_path(spark, "topic-model"))
    classifier.train(
        deduplicate_messages(log.filter(is_training), "msg_value"),
        CLASSIFIED_TOPICS,
        model_tables,
    )
    return classifier.TopicModel(model_tables).predict(
        deduplicate_messages(log.filter(~is_training), "msg_value")
    )


def message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to eight themes in the log, each with its top words and its share of messages that contain words."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "msg_value"
    )
    return themes.describe_themes(
        themes.assign_themes(messages, themes.fit_themes(messages, THEMES))
    )


def vocabulary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary growth curve per topic and forecast the counters needed at 10x the word volume."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "message_log"), "msg_value", "arrived_at"
    )
    return forecast_vocabulary(
        compute_vocabulary_curve(messages, LONG_INTERVAL), growth=10
    )


VOCABULARY_FORECAST_SQL = sql.build_statement(
    """
    SELECT topic, n AS words, v AS vocabulary, exponent, exp(y + exponent * (ln(10 * n) - x)) AS forecast
    FROM (SELECT topic, max(words) AS n, max(vocabulary) AS v, avg(ln(words)) AS x, avg(ln(vocabulary)) AS y,
                 if(min(vocabulary) = v, 0, regr_slope(ln(vocabulary), ln(words))) AS exponent
          FROM curve GROUP BY topic HAVING count(*) >= 3)""",
    sql.MESSAGES_CTE,
    VOCABULARY_CURVE,
)

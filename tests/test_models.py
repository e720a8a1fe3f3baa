"""Test the topic classifier against a pure-Python naive Bayes reference, and theme fitting on synthetic data."""

import math
from collections import defaultdict
from random import Random

import pytest

from tests.support import (
    create_df,
    message,
    collect_sorted_rows,
    read_stored_messages,
    word_counts,
    split_into_words,
)
from wordweir.operators import classifier, themes
from wordweir.plans import mining
from wordweir.schemas import MESSAGE_SCHEMA
from wordweir.sinks.tables import TableSet


@pytest.mark.parametrize("common_words", [classifier.COMMON_WORDS, 40])
def test_held_out_predictions_match_naive_bayes_reference(
    spark, data_dir, monkeypatch, common_words
):
    monkeypatch.setattr(classifier, "COMMON_WORDS", common_words)
    messages = [
        msg
        for msg in read_stored_messages(data_dir)
        if msg.topic in mining.CLASSIFIED_TOPICS
    ]
    training, held_out = defaultdict(list), {}
    for msg in messages:
        if msg.arrived_at < mining.TRAINED_UNTIL:
            training[msg.topic].append(msg)
        else:
            held_out[msg[:3]] = msg.msg_value
    counts = {
        topic: word_counts(topic_messages) for topic, topic_messages in training.items()
    }
    vocabulary = set().union(*counts.values())

    def score(topic, value):
        denominator = counts[topic].total() + len(vocabulary)
        known_words = [word for word in split_into_words(value) if word in vocabulary]
        return math.log(len(training[topic])) + sum(
            math.log((counts[topic][word] + 1) / denominator) for word in known_words
        )

    rows = collect_sorted_rows(mining.topic_classifier(spark, data_dir))
    prediction_by_value = {}
    assert [row[:3] for row in rows] == sorted(held_out)
    for *message_id, predicted in rows:
        value = held_out[tuple(message_id)]
        assert score(predicted, value) == pytest.approx(
            max(score(topic, value) for topic in counts)
        )
        assert prediction_by_value.setdefault(value, predicted) == predicted


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([message(0, None, topic="b")], "b")]
)
def test_only_topics_seen_in_training_are_predicted(
    spark, location, training, expected
):
    model_tables = TableSet(spark, location)
    classifier.train(
        create_df(spark, training, MESSAGE_SCHEMA), ["a", "b"], model_tables
    )
    predictions_df = classifier.TopicModel(model_tables).predict(
        create_df(spark, [message(1, "x", topic="a")], MESSAGE_SCHEMA)
    )
    assert collect_sorted_rows(predictions_df) == [("a", 0, 1, expected)]


def test_recovers_synthetic_themes_and_assigns_held_out_messages(spark):
    rng = Random(4)

    def generate_messages(subjects):
        vocabularies = {
            subject: [f"{subject}{i}" for i in range(10)] + ["the"] * 5
            for subject in set(subjects)
        }
        lines = [
            (subject, " ".join(rng.choices(vocabularies[subject], k=12)))
            for subject in subjects
        ]
        return create_df(
            spark,
            [
                message(offset, line, key=subject)
                for offset, (subject, line) in enumerate(lines)
            ],
            MESSAGE_SCHEMA,
        )

    model = themes.fit_themes(generate_messages(["sea", "sky"] * 200), themes=2)
    assigned_df = themes.assign_themes(
        generate_messages(["sea"] * 75 + ["sky"] * 25), model
    )
    assert assigned_df.select("msg_key", "theme").distinct().count() == 2
    subjects_by_share = {
        share: {word[:3] for word in words}
        for _, _, share, words in collect_sorted_rows(
            themes.describe_themes(assigned_df)
        )
    }
    assert subjects_by_share == {0.75: {"sea"}, 0.25: {"sky"}}


def test_recovers_synthetic_themes_with_large_sparse_vocabulary(spark):
    rng, subjects = Random(5), ["sea", "sky"] * 1500
    lines = (
        " ".join(f"{subject}{rng.randrange(20_000)}" for _ in range(60))
        for subject in subjects
    )
    messages_df = create_df(
        spark,
        [
            message(offset, line, key=subjects[offset])
            for offset, line in enumerate(lines)
        ],
        MESSAGE_SCHEMA,
    )
    model = themes.fit_themes(messages_df, themes=2)
    assert model.count() > 39_000
    assignments = collect_sorted_rows(
        themes.assign_themes(messages_df, model).select("msg_key", "theme").distinct()
    )
    assert assignments in ([("sea", 0), ("sky", 1)], [("sea", 1), ("sky", 0)])


def test_themes_cover_all_messages_with_words(spark, awkward_dir):
    rows = collect_sorted_rows(mining.message_themes(spark, awkward_dir))
    messages = read_stored_messages(awkward_dir)
    assert sum(row[1] for row in rows) == sum(
        any(split_into_words(msg.msg_value)) for msg in messages
    )
    assert sum(row[2] for row in rows) == pytest.approx(1)
    assert all(
        0 < len(row[3]) <= 10 and set(row[3]) <= set(word_counts(messages))
        for row in rows
    )

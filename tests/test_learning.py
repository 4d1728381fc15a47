"""Tests for the trained models, using held-out data or synthetic text with known structure."""

import random

import numpy as np
import pyarrow as pa
import pytest
from lexmill.operators.learning.subjects import SubjectModel
from lexmill.operators.learning.topics import TopicModel
from lexmill.plans.entities_sql import EXPLODE_ANNOTATIONS
from lexmill.sources.scratch import materialize
from tests.brute_force import cases as brute
from tests.support.compare import assert_rows_equal


def compute_f1(pairs):
    """Compute micro-averaged F1 over the entity classes from ``(label, predicted)`` pairs."""
    true_positives = sum(label == predicted != "O" for label, predicted in pairs)
    return (
        2
        * true_positives
        / sum((label != "O") + (predicted != "O") for label, predicted in pairs)
    )


def assert_matches_service_entities(tagged_df, cases):
    rows = tagged_df.filter("kind != 'O'").select("id", "kind", "token").collect()
    predicted = {tuple(row) for row in rows if row.id in cases}
    expected = {
        (case_id, kind, token)
        for case_id, case in cases.items()
        for kind in brute.ENTITY_KINDS
        for token in case[kind.lower()]
    }
    assert len(predicted & expected) > 0.8 * max(len(predicted), len(expected))


def test_case_without_terms_falls_back_to_most_frequent_labels(spark, tmp_path):
    rows = (
        [(["ship"], ["sea"])] * 10 + [(["the"], ["costs"])] * 60 + [(["odd"], ["rare"])]
    )
    model = SubjectModel(spark, tmp_path).fit(
        spark.createDataFrame(rows, ["terms", "labels"]), 3
    )
    test_df = spark.createDataFrame(
        [("a", ["ship"]), ("b", [])], "id string, terms array<string>"
    )
    expected = [("a", 1, "sea"), ("a", 2, "costs"), ("b", 1, "costs"), ("b", 2, "sea")]
    assert_rows_equal(model.propose(test_df, 3), expected)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    topic_terms = {
        name: [f"{name}{i}" for i in range(8)] for name in ("sea", "tax", "land")
    }
    rows = [
        (f"{topic} {i}", rng.choices(topic_terms[topic], k=30))
        for topic in topic_terms
        for i in range(40)
    ]
    cases_df = spark.createDataFrame(rows, ["id", "terms"])
    TopicModel(spark, tmp_path).fit(cases_df, n_topics=3, max_share=0.5)
    dominant_topics = (
        TopicModel(spark, tmp_path)
        .mixes(cases_df, n_words=8)
        .filter("share > 0.8")
        .collect()
    )
    assert len(dominant_topics) == len(rows)
    assert all(
        sorted(row.topic_words.split()) == topic_terms[row.id.split()[0]]
        for row in dominant_topics
    )


def test_topic_model_recovers_rare_term_topic_in_large_vocabulary(spark, tmp_path):
    common_terms = [f"common{i}" for i in range(70_000)]
    rare_terms = [f"planted{i}" for i in range(8_000)]
    table = pa.table(
        {"id": list("abcde"), "terms": [common_terms] * 3 + [rare_terms] * 2}
    )
    cases_df = materialize(spark.createDataFrame(table))
    model = TopicModel(spark, tmp_path).fit(cases_df, n_topics=2, max_share=1.0)
    dominant_topics_df = model.mixes(cases_df, n_words=1).filter("share > 0.8")
    expected = [(case_id, "common") for case_id in "abc"] + [
        (case_id, "plante") for case_id in "de"
    ]
    assert_rows_equal(
        dominant_topics_df.selectExpr("id", "left(topic_words, 6)"), expected
    )

"""Tests for the quality classifier."""

import zlib

import numpy as np
import pytest

from lexmill.llm import batches, jobs, nbsvm
from lexmill.llm.quality import ngram_indicators, score_quality, train_quality_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support.tables import read_rows


def generate_low_quality_text(seed):
    """Generate low-quality text: all caps with exclamation marks, or a single repeated word."""
    return (
        generate_prose(seed, 30).upper().replace(" ", "!! ")
        if seed % 2
        else f"Word{seed} " * 30
    )


TRAINING_ROWS = [
    (100 + i, generate_prose(i, 30) if i % 3 else generate_low_quality_text(i))
    for i in range(90)
]
LABEL_ROWS = [(100 + i, int(i % 3 > 0)) for i in range(90)]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_log_count_ratios_match_hand_computed_values():
    examples = [np.array([0, 1]), np.array([0]), np.array([2])]
    is_positive = np.array([1, 1, 0]) > 0
    ratios = nbsvm.log_count_ratios(examples, is_positive)
    assert ratios[:4] == pytest.approx(np.log([3 / 6 * 4, 2 / 6 * 4, 1 / 6 * 2, 1]))


def test_fitted_weights_are_locally_optimal():
    rng = np.random.default_rng(0)
    examples = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(80)]
    is_positive = np.array(
        [(0 in features) != (rng.random() < 0.15) for features in examples]
    )
    model = nbsvm.fit_hinge(examples, is_positive, cost=2.0, tolerance=1e-4)

    def objective(weights, bias):
        margins = np.array(
            [*map(nbsvm.Model(model.ratios, weights, bias).margin, examples)]
        )
        hinge_loss = np.maximum(0, 1 - np.where(is_positive, margins, -margins))
        return (weights @ weights + bias**2) / 2 + 2.0 * hinge_loss.sum()

    fitted_loss = objective(model.weights[:6], model.bias)
    for step in rng.normal(0, 0.05, (300, 7)):
        assert (
            objective(model.weights[:6] + step[:6], model.bias + step[6])
            > fitted_loss - 1e-3
        )


def test_chunking_long_text_preserves_features(monkeypatch):
    text = f"  {generate_prose(0, 300)}{' ' * 40}end.".encode()
    expected = ngram_indicators(text)
    monkeypatch.setattr(batches, "PIECE_BYTES", 7)
    assert np.array_equal(ngram_indicators(text), expected)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = jobs.quality_scores(spark, sample_dir)
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = scores.collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    training_ids = {
        row.doc_id for row in jobs.training_labels(spark, sample_dir).collect()
    }
    assert (
        training_ids == {row.doc_id for row in rows if not row.held_out} & labels.keys()
    )


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (77, 0),
    ]
    unseen_rows = [
        (50, generate_low_quality_text(500)),
        (51, generate_low_quality_text(501)),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS + unseen_rows)
    )
    model = train_quality_model(docs, make_labels(spark, LABEL_ROWS + edge_case_labels))
    rows = score_quality(docs, model).collect()
    assert_columns_preserved(rows, "score")
    assert len(rows) == len(TRAINING_ROWS + EDGE_CASE_ROWS + unseen_rows)
    assert len({row.score for row in rows if row.doc_id in (3, 4, 5)}) == 1
    predictions = {row.doc_id: row.predicted for row in rows}
    assert [predictions[doc_id] for doc_id in (1, 2**63 - 1, 50, 51)] == [1, 1, 0, 0]


@pytest.mark.parametrize("bound", [{"max_examples": 10}, {"max_indicators": 500}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    def fake_fit(examples, *_):
        sizes = np.array([*map(len, examples)], np.float32)
        return nbsvm.Model(sizes, sizes, 0.0)

    monkeypatch.setattr(nbsvm, "fit", fake_fit)
    sizes = train_quality_model(
        make_documents(spark, TRAINING_ROWS), make_labels(spark, LABEL_ROWS), **bound
    ).weights
    assert 5 < len(sizes) <= bound.get("max_examples", 90)
    assert sizes.sum() <= bound.get("max_indicators", 10**6)


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert score_quality(make_documents(spark, [(1, "any")]), model).first()[-2:] == (
        0.5,
        1,
    )

"""Scaling tests for maximal phrase mining with many rare phrases or skewed prefixes."""

import pytest

from lexmill.operators.corpus.maximal_phrases import maximal_phrases
from tests.brute_force import corpus as brute
from tests.scaling.texts import make_texts_df, generate_random_lines
from tests.support.compare import assert_rows_equal


def test_each_token_position_is_shuffled_once_for_all_short_lengths(
    spark, shuffled_bytes
):
    lines = generate_random_lines(3000, 300)
    assert_rows_equal(
        maximal_phrases(make_texts_df(spark, lines), 3),
        brute.find_maximal_phrases(lines, 3),
    )
    assert shuffled_bytes() < 80 * 20 * len(lines)


@pytest.mark.parametrize("min_count", [1, 3])
def test_finds_all_phrases_with_skewed_prefix(spark, monkeypatch, min_count):
    monkeypatch.setattr("lexmill.operators.corpus.gathering.TEXT_BYTES_PER_TASK", 2000)
    lines = generate_random_lines(120, 4, opening="aaaaaa")
    expected = brute.find_maximal_phrases(lines, min_count)
    assert_rows_equal(maximal_phrases(make_texts_df(spark, lines), min_count), expected)

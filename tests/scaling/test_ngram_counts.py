"""Scaling tests for counting n-grams of every length up to a maximum."""

import pytest

from lexmill.operators.corpus.ngrams import count_ngrams_up_to
from tests.scaling.texts import make_texts_df, generate_random_lines, sources_by_ngram
from tests.support.compare import assert_rows_equal


def counts(lines, max_n):
    return [
        (n, ngram, len(sources), len(set(sources)))
        for n in range(1, max_n + 1)
        for ngram, sources in sources_by_ngram(lines, n, 3).items()
    ]


def test_each_token_position_is_shuffled_once_for_all_lengths(spark, shuffled_bytes):
    lines = generate_random_lines(3000, 300)
    assert_rows_equal(
        count_ngrams_up_to(make_texts_df(spark, lines), 5, 3), counts(lines, 5)
    )
    assert shuffled_bytes() < 50 * 20 * len(lines)


@pytest.mark.parametrize("max_n", [1, 2, 4])
def test_counts_are_correct_with_skewed_prefix(spark, monkeypatch, max_n):
    monkeypatch.setattr("lexmill.operators.corpus.gathering.TEXT_BYTES_PER_TASK", 2000)
    lines = generate_random_lines(200, 10, opening="aaaaaaaa")
    assert_rows_equal(
        count_ngrams_up_to(make_texts_df(spark, lines), max_n, 3), counts(lines, max_n)
    )

"""Scaling tests for the n-gram index."""

from lexmill.operators.corpus.ngrams import build_index_entries
from tests.scaling.texts import make_texts_df, generate_random_lines, sources_by_ngram
from tests.support.compare import assert_rows_equal


def entries(lines):
    ngram_sources = sources_by_ngram(lines, 3, 2)
    return [
        (ngram, len(sources), sorted(set(sources)))
        for ngram, sources in ngram_sources.items()
    ]


def test_rare_ngrams_are_shuffled_without_partial_aggregates(spark, shuffled_bytes):
    lines = generate_random_lines(3000, 300)
    assert_rows_equal(
        build_index_entries(make_texts_df(spark, lines), 3, 2), entries(lines)
    )
    assert shuffled_bytes() < 20 * 18 * len(lines)


def test_partitions_scale_with_input_and_hot_ngram_count_is_correct(spark, monkeypatch):
    monkeypatch.setattr("lexmill.operators.corpus.gathering.TEXT_BYTES_PER_TASK", 2000)
    lines = generate_random_lines(600, 10, opening="aaaaaaaa")
    index_df = build_index_entries(make_texts_df(spark, lines), 3, 2)
    assert_rows_equal(index_df, entries(lines))
    assert index_df.rdd.getNumPartitions() > 20

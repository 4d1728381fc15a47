"""Tests for the n-gram index and other corpus jobs."""

import random
from datetime import datetime

import pytest

from lexmill.operators.corpus import ngrams
from lexmill.operators.corpus.language_model import TrigramModel
from lexmill.operators.corpus.maximal_phrases import maximal_phrases
from lexmill.operators.corpus.store import NgramStore
from lexmill.plans import corpus, corpus_sql
from tests.brute_force import corpus as brute
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_jobs_with_sql,
)
from tests.support.tables import read_text_output


def create_text_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, text string")


@pytest.mark.parametrize("job", get_jobs_with_sql(corpus, corpus_sql))
def test_job_matches_reference_sql(spark, data_dir, job):
    result_df = getattr(corpus, job)(spark, data_dir)
    assert_matches_sql(result_df, getattr(corpus_sql, job.upper()), data_dir)


@pytest.mark.parametrize(
    "job", ["source_overlap", "shared_passages", "ngram_concordance"]
)
def test_salted_and_tiled_plans_match_reference_sql(
    spark, awkward_dir, as_if_large, job
):
    result_df = getattr(corpus, job)(spark, awkward_dir)
    assert_matches_sql(result_df, getattr(corpus_sql, job.upper()), awkward_dir)


def test_ngrams_respect_line_boundaries_and_preserve_raw_tokens(spark):
    text_df = create_text_df(
        spark,
        ("s", "a b\nc d"),
        ("s", "e \t e e"),
        ("s", "A b."),
        ("s", "alone"),
        ("s", None),
        ("data.txt", "x y"),
        ("a.txt", "x y"),
    )
    expected = [
        ("a b", 1, ["s"]),
        ("c d", 1, ["s"]),
        ("e e", 2, ["s"]),
        ("A b.", 1, ["s"]),
        ("x y", 2, ["a.txt", "data.txt"]),
    ]
    assert_rows_equal(ngrams.build_index_entries(text_df, 2), expected)


class TestFolderToFolder:
    @pytest.fixture
    def folder(self, tmp_path):
        folder = tmp_path / "in"
        folder.mkdir()
        (folder / "b copy.txt").write_bytes(b"red fox runs\r\nred fox\rzed zed zed")
        (folder / "a+%20.txt").write_text(
            "red  fox\n\n😀 x\n😀 x\nｚ x\nｚ x\n", encoding="utf-8"
        )
        return folder

    def test_writes_sorted_tab_separated_entries(
        self, spark, folder, tmp_path, as_if_large
    ):
        corpus.build_ngram_index(spark, 2, 2, folder, tmp_path / "out")
        assert read_text_output(tmp_path / "out") == [
            "red fox\t3\ta+%20.txt b copy.txt",
            "zed zed\t2\tb copy.txt",
            "ｚ x\t2\ta+%20.txt",
            "😀 x\t2\ta+%20.txt",
        ]
        assert (tmp_path / "out" / "_SUCCESS").exists()

    def test_rejects_invalid_arguments_before_writing(self, spark, folder, tmp_path):
        with pytest.raises(ValueError, match="n must be at least 1"):
            corpus.build_ngram_index(spark, 0, 1, folder, tmp_path / "out")
        with pytest.raises(FileNotFoundError):
            corpus.build_ngram_index(
                spark, 2, 1, tmp_path / "missing", tmp_path / "out"
            )
        assert list(tmp_path.iterdir()) == [folder]

    def test_rejects_existing_output_path(self, spark, folder):
        with pytest.raises(FileExistsError):
            corpus.build_ngram_index(spark, 2, 1, folder, folder)


def test_ngram_store_loads_are_idempotent_and_survive_compaction(spark, tmp_path):
    store = NgramStore(spark, tmp_path, 2)
    second_load_df = create_text_df(spark, ("s", "a b"), ("t", "a b c"))
    store.add("first", create_text_df(spark, ("s", "a b"), ("s", "x y")))
    store.add("second", second_load_df)
    store.add("second", second_load_df)
    assert_rows_equal(store.changes("second", 2), [("a b", 1, 3, 2, "new")])

    store.compact()
    store.add("third", create_text_df(spark, ("t", "a b"), ("u", "x y")))
    assert_rows_equal(store.entries(), [("a b", 4, 2), ("b c", 1, 1), ("x y", 2, 2)])
    assert_rows_equal(
        store.source_counts().filter("ngram = 'a b'"),
        [("a b", "s", 2), ("a b", "t", 2)],
    )


def test_maximal_phrases_match_brute_force(spark, data_dir):
    assert_rows_equal(
        corpus.maximal_frequent_phrases(spark, data_dir),
        brute.find_maximal_phrases(brute.read_tokenized_lines(data_dir), 10),
        "phrase string, n_tokens int, freq bigint, n_sources bigint",
    )


def test_maximal_phrases_in_long_near_duplicates_with_small_vocabulary(spark):
    rng = random.Random(1)
    original = rng.choices("ab", k=150)
    lines = []
    for i in range(8):
        variant = original[rng.randint(0, 20) :]
        variant[rng.randrange(len(variant))] = "c"
        lines.append((f"s{i % 3}", tuple(variant)))
    text_df = create_text_df(
        spark, *[(source, " ".join(tokens)) for source, tokens in lines]
    )
    assert_rows_equal(maximal_phrases(text_df, 3), brute.find_maximal_phrases(lines, 3))


def test_maximal_phrases_diverging_after_long_common_prefix(spark):
    prefix = [f"w{i}" for i in range(130)]
    lines = [
        (f"s{copy_id}", (f"own{length}.{copy_id}", *prefix[:length], *suffix))
        for length, suffix in [(40, "x"), (70, "y"), (71, ""), (100, "zz"), (130, "")]
        for copy_id in range(3)
    ]
    text_df = create_text_df(
        spark, *[(source, " ".join(tokens)) for source, tokens in lines]
    )
    assert_rows_equal(maximal_phrases(text_df, 3), brute.find_maximal_phrases(lines, 3))


def test_maximal_phrase_in_long_line_of_one_repeated_token(spark):
    phrases_df = maximal_phrases(create_text_df(spark, ("s", "a " * 16_000)), 10)
    assert_rows_equal(phrases_df, [(" ".join("a" * 15_991), 15_991, 10, 1)])


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    lines = brute.read_tokenized_lines(data_dir)
    estimates = corpus.approx_distinct_ngrams(spark, data_dir).collect()
    assert sorted(row.n for row in estimates) == [1, 2, 3, 4, 5]
    for n, occurrences, estimate in estimates:
        counts = brute.count_ngrams(lines, n)
        assert occurrences == counts.total()
        assert abs(estimate - len(counts)) <= max(2, 0.05 * len(counts))


@pytest.mark.parametrize("one_in", [5000, 100])
def test_frequency_estimates_are_within_error_bounds(spark, data_dir, one_in):
    counts = brute.count_ngrams(brute.read_tokenized_lines(data_dir), 3)
    total = counts.total()
    estimates = corpus.approx_frequent_ngrams(spark, data_dir, one_in=one_in).collect()
    frequent_ngrams = [row.ngram for row in estimates]
    assert len(frequent_ngrams) == len(set(frequent_ngrams))
    assert set(frequent_ngrams) >= {
        ngram for ngram, freq in counts.items() if freq >= total / one_in
    }
    for row in estimates:
        assert row.total == total
        assert (
            abs(row.freq_estimate - counts[row.ngram])
            <= total / one_in / 2
            <= counts[row.ngram]
        )


def test_language_model_probabilities_sum_to_one_for_seen_and_unseen_contexts(
    spark, tmp_path
):
    TrigramModel(spark, tmp_path).fit(
        create_text_df(spark, ("s", "a b c a b d a b c b c a"))
    )
    contexts = ["a b", "d b", "q q"]
    trigrams_df = create_text_df(
        spark, *[("s", f"{context} {word}") for context in contexts for word in "abcdz"]
    )
    scored_df = TrigramModel(spark, tmp_path).score(trigrams_df)
    scores = {row.ngram: row.probability for row in scored_df.collect()}
    for context in contexts:
        assert sum(scores[f"{context} {word}"] for word in "abcd") == pytest.approx(1)
        assert scores[f"{context} a"] > scores[f"{context} z"] == 0


def test_scores_new_text_with_model_trained_on_earlier_text(spark, data_dir):
    def is_new(row):
        return row["added_at"] is not None and row["added_at"] >= datetime(2025, 3, 24)

    probability = brute.fit_kneser_ney(
        brute.read_tokenized_lines(data_dir, lambda row: not is_new(row))
    )
    counts = brute.count_ngrams(brute.read_tokenized_lines(data_dir, is_new), 3)
    expected = [
        (ngram, freq, probability(tuple(ngram.split(" "))))
        for ngram, freq in counts.items()
    ]
    assert_rows_equal(corpus.ngram_score_new_text(spark, data_dir), expected)

"""Tests for suffix array construction and the removal of duplicate line runs."""

import random
from os.path import commonprefix

from lexmill.llm import jobs
from lexmill.llm.line_dedup import find_duplicate_line_runs, drop_duplicate_lines
from lexmill.llm.suffix_array import build_suffix_array
from lexmill.sources.scratch import materialize
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows


def generate_near_duplicates(rng, alphabet, length, n_copies):
    original = rng.choices(alphabet, k=length)
    for _ in range(n_copies):
        copy = original[rng.randrange(length // 2) : length - rng.randrange(3)]
        copy[rng.randrange(len(copy))] = rng.choice(alphabet)
        yield copy


def test_suffix_array_and_lcp_match_naive_sort(spark):
    sequences = [
        *generate_near_duplicates(random.Random(0), [0, 1, 5], 60, 10),
        [5] * 40,
        [5] * 16,
        [1],
    ]
    suffixes = {
        100 * sequence_index + start: sequence[start:]
        for sequence_index, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    rows = [(pos, suffix[0], len(suffix)) for pos, suffix in suffixes.items()]
    symbols = materialize(
        spark.createDataFrame(rows, "at bigint, symbol bigint, remaining int")
    )
    order = sorted(suffixes, key=lambda pos: (suffixes[pos], pos))
    prev_suffixes = [[], *map(suffixes.get, order)]
    expected = [
        (i, pos, len(commonprefix([prev_suffixes[i], suffixes[pos]])))
        for i, pos in enumerate(order)
    ]
    assert_rows_equal(build_suffix_array(symbols), expected)


def test_deduplicates_short_line_runs_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    lines = ["a", " a\r", "bb", "cccc", "", "\t"]
    copies = [
        *generate_near_duplicates(rng, lines, 18, 40),
        ["bb"] * 15,
        ["once", "a", "bb", "only"],
    ]
    texts = [
        "\n".join(copy)
        for copy in copies + [rng.choices(lines, k=9) for _ in range(40)]
    ]
    cleaned = drop_duplicate_lines(
        make_documents(spark, enumerate(texts)), min_lines=3, min_chars=7
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_deleted_lines"),
        [(i, *result) for i, result in enumerate(remove_duplicate_lines(texts, 3, 7))],
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    results = remove_duplicate_lines([text for _, text in rows])
    assert_rows_equal(
        jobs.texts_without_copied_lines(spark, sample_dir),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, results)],
        "doc_id bigint, text string, n_deleted_lines int",
    )


def test_handles_edge_cases_and_long_duplicate_run(spark):
    rows = EDGE_CASE_ROWS + [(50, f"Before\n{LONG_TEXT}\n\nafter", "b")]
    cleaned = drop_duplicate_lines(add_conflicting_columns(make_documents(spark, rows)))
    assert_columns_preserved(cleaned.collect())
    duplicates = {(2**63 - 1, "a"): ("", 400), (None, "b"): ("", 1)}
    expected = [
        (doc_id, *duplicates.get((doc_id, source), (text, 0)))
        for doc_id, text, source in rows
    ]
    assert_rows_equal(cleaned.select("doc_id", "text", "n_deleted_lines"), expected)


def test_duplicate_run_includes_short_and_blank_lines(spark):
    texts = [
        "Yes.\nA longer notice\nNo.",
        "No.\nnew\nYes.\n\nA longer notice\nNo.\n\nnewer\nYes.",
    ]
    assert_rows_equal(
        find_duplicate_line_runs(make_documents(spark, enumerate(texts)), min_chars=12),
        [(1, 2, 5)],
    )


def test_removes_short_boilerplate_and_keeps_incidental_duplicates(spark, as_if_large):
    bodies = [f"Page {i}" + "\nYes.\nYes." * (i < 9) for i in range(10)]
    texts = [f"{body}\nAll rights reserved." for body in bodies]
    assert_rows_equal(
        drop_duplicate_lines(
            make_documents(spark, [*enumerate(texts), (1, texts[1])])
        ).select("text"),
        [(text,) for text in [texts[0], *bodies[1:], bodies[1]]],
    )


def test_boilerplate_requires_min_doc_frequency_and_does_not_split_longer_runs(spark):
    texts = ["Menu\none\nNo.", "Menu\nA notice", "Menu\nA notice", "No.\ntwo"]
    docs = make_documents(spark, enumerate(texts))
    runs = find_duplicate_line_runs(
        docs, min_chars=12, boilerplate_share=0.75, boilerplate_docs=2
    )
    assert_rows_equal(runs, [(1, 0, 0), (2, 0, 1)])


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents(spark, [])).isEmpty()

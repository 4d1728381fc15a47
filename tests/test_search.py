"""Tests for the inverted index and the search jobs."""

import math
from collections import Counter

import pytest

from lexmill.plans import cases, search
from tests.brute_force import cases as brute_cases
from tests.brute_force import search as brute
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows, write_rows

EXPECTED_SCHEMAS = {
    "search_terms": "search_id bigint, id string, matched_terms int",
    "search_top_k": "search_id bigint, rank int, id string, score double",
    "search_query_string": "search_id bigint, id string, clauses_hit int",
    "search_phrase": "search_id bigint, id string, field string, hits bigint, first_position int",
    "search_proximity": "search_id bigint, id string, field string, span int, start_position int",
    "search_fuzzy": "search_id bigint, id string, term string, distance int",
    "suggest_spellings": (
        "search_id bigint, typed string, term string, distance int, n_cases bigint"
    ),
    "suggest_terms": "search_id bigint, rank int, term string, n_cases bigint",
    "search_entity_facets": (
        "search_id bigint, kind string, rank int, entity string, n_cases bigint, n_matches bigint"
    ),
    "search_significant_terms": (
        "search_id bigint, rank int, term string, match_cases bigint, all_cases bigint, "
        "score double"
    ),
    "search_more_like_this": "seed_id string, rank int, id string, similarity double",
}


@pytest.fixture(scope="module")
def collection_of(spark, tmp_path_factory):
    """Return a function that gets a data directory's collection path, building it on first use."""
    collection_dirs = {}

    def get_collection_dir(data_dir):
        if data_dir not in collection_dirs:
            collection_dirs[data_dir] = tmp_path_factory.mktemp("collection")
            cases.index_documents(spark, data_dir, output=collection_dirs[data_dir])
        return collection_dirs[data_dir]

    return get_collection_dir


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_search_matches_brute_force(spark, data_dir, collection_of, job):
    result = getattr(search, job)(spark, data_dir, collection=collection_of(data_dir))
    assert_rows_equal(result, getattr(brute, job)(data_dir), EXPECTED_SCHEMAS[job])


@pytest.mark.parametrize("job", ["search_top_k", "search_phrase", "search_fuzzy"])
def test_search_matches_brute_force_above_broadcast_threshold(
    spark, awkward_dir, collection_of, as_if_large, job
):
    result = getattr(search, job)(
        spark, awkward_dir, collection=collection_of(awkward_dir)
    )
    assert_rows_equal(result, getattr(brute, job)(awkward_dir))


def test_snippets(spark, data_dir):
    assert_rows_equal(
        search.search_snippets(spark, data_dir),
        brute.search_snippets(data_dir),
        "search_id bigint, rank int, id string, sentence_no int, snippet string, matched_terms int",
    )


def test_postings(spark, data_dir):
    analyzed_cases = brute.analysed(data_dir)
    expected = [
        (field, term, case_id, tf, len(terms))
        for case_id, case in analyzed_cases.items()
        for field, terms in case.items()
        for term, tf in Counter(terms).items()
    ]
    schema = "field string, term string, id string, tf bigint, field_len bigint"
    assert_rows_equal(search.build_inverted_index(spark, data_dir), expected, schema)


def test_field_statistics(spark, data_dir):
    expected = []
    for field in brute_cases.FIELDS:
        term_lists = [
            case[field] for case in brute.analysed(data_dir).values() if case[field]
        ]
        lengths = list(map(len, term_lists))
        vocabulary = set().union(*term_lists)
        n_docs, total_terms = len(lengths), sum(lengths)
        expected.append(
            (
                field,
                n_docs,
                total_terms,
                len(vocabulary),
                max(lengths),
                total_terms / n_docs,
            )
        )
    assert_rows_equal(
        search.index_field_stats(spark, data_dir),
        expected,
        "field string, n_docs bigint, total_terms bigint, distinct_terms bigint, max_len bigint, "
        "avg_len double",
    )


def test_ranking_metrics_use_catchphrases_as_relevance_labels(
    spark, data_dir, tmp_path
):
    cases_by_id = brute_cases.collection(data_dir)
    labels_by_case = {
        case_id: set(brute_cases.get_case_labels(case))
        for case_id, case in cases_by_id.items()
    }
    label_counts = Counter(
        label for case_labels in labels_by_case.values() for label in case_labels
    )
    query_labels = [label for label, count in label_counts.items() if count >= 3]
    searches = [
        (search_id, "any", label, ["sentences"])
        for search_id, label in enumerate(query_labels)
    ]
    write_rows(tmp_path / "saved_searches.parquet", "saved_searches", searches)
    write_rows(
        tmp_path / "case_files.parquet", "case_files", read_rows(data_dir, "case_files")
    )
    write_rows(tmp_path / "tagger_responses.parquet", "tagger_responses", [])
    hits = list(brute.search_top_k(str(tmp_path)))
    expected = []
    for search_id, label in enumerate(query_labels):
        query_hits = [
            (rank, case_id)
            for hit_search_id, rank, case_id, _ in hits
            if hit_search_id == search_id
        ]
        relevant_ranks = [
            rank for rank, case_id in query_hits if label in labels_by_case[case_id]
        ]
        dcg, ideal_dcg = (
            sum(1 / math.log2(rank + 1) for rank in ranks)
            for ranks in (relevant_ranks, range(1, min(label_counts[label], 10) + 1))
        )
        first_rank = min(relevant_ranks, default=math.inf)
        expected.append(
            (
                label,
                label_counts[label],
                len(query_hits),
                len(relevant_ranks),
                1 / first_rank,
                dcg / ideal_dcg,
            )
        )
    assert_rows_equal(
        search.search_rank_quality(spark, data_dir),
        expected,
        "label string, n_relevant bigint, n_hits int, n_relevant_hits int, "
        "reciprocal_rank double, ndcg double",
    )

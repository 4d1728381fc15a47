"""Scaling tests for batched ranked search."""

from lexmill.operators.search.index import (
    SearchIndex,
    build_term_dictionary,
    compute_field_statistics,
    build_postings,
)
from lexmill.operators.search.relevance import rank_matches
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import SCHEMAS
from tests.support.compare import assert_rows_equal


def run_ranked_search(spark, sentences, queries):
    rows = [(f"{i:04d}", text) for i, text in enumerate(sentences)]
    cases = spark.createDataFrame(rows, "id string, sentences string")
    postings = materialize(build_postings(cases, ["sentences"]))
    dictionary = materialize(build_term_dictionary(postings))
    index = SearchIndex(postings, dictionary, compute_field_statistics(dictionary))
    searches = [
        (i, kind, text, ["sentences"]) for i, (kind, text) in enumerate(queries)
    ]
    searches = spark.createDataFrame(searches, SCHEMAS["saved_searches"])
    return rank_matches(index, searches, 2).drop("score")


def test_does_not_shuffle_a_row_per_search_case_pair(spark, shuffled_bytes):
    ranked_df = run_ranked_search(
        spark, ["oak kiln"] * 1000, [("any", "oak kiln")] * 500
    )
    assert_rows_equal(
        ranked_df, [(i, rank + 1, f"{rank:04d}") for i in range(500) for rank in (0, 1)]
    )
    assert shuffled_bytes() < 1000 * 500

"""Phrase and proximity searches, evaluated using the term positions in the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    col,
    collect_list,
    flatten,
    get,
    reduce,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lexmill.functions.arrays import select_once
from lexmill.operators.search.index import SearchIndex
from lexmill.operators.search.matching import explode_query_terms

MATCH_KEYS = ("search_id", "id", "field")


def _find_fields_with_all_terms(
    index: SearchIndex, search_terms: DataFrame
) -> DataFrame:
    """Return the fields containing every search term, with each term's positions in ``found``."""
    return (
        index.find(search_terms)
        .groupBy(*MATCH_KEYS, "n_terms")
        .agg(collect_list(struct("offset", "positions")).alias("found"))
        .filter(size("found") == col("n_terms"))
    )


def match_phrases(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, id, field, hits, first_position)`` for ``phrase`` searches."""
    # Subtract each term's offset to get candidate start positions, then intersect across terms.
    candidate_starts = transform(
        "found",
        lambda term: transform(term["positions"], lambda pos: pos - term["offset"]),
    )
    phrase_starts = reduce(
        "votes", get("votes", 0), lambda acc, x: array_intersect(acc, x)
    )
    return (
        _find_fields_with_all_terms(
            index, explode_query_terms(searches, ["phrase"], in_order=True)
        )
        .select(*MATCH_KEYS, select_once(votes=candidate_starts))
        .select(*MATCH_KEYS, select_once(starts=phrase_starts))
        .filter(size("starts") > 0)
        .select(
            *MATCH_KEYS,
            size("starts").cast("bigint").alias("hits"),
            array_min("starts").alias("first_position"),
        )
    )


def match_proximity(
    index: SearchIndex, searches: DataFrame, max_span: int
) -> DataFrame:
    """Return ``(search_id, id, field, span, start_position)`` for ``near`` searches.

    Finds the shortest span that contains every term and is at most ``max_span`` tokens long. Ties
    are broken by the earliest start position.
    """
    hits = transform(
        "found",
        lambda term: transform(
            term["positions"],
            lambda pos: struct(pos.alias("at"), term["offset"].alias("term")),
        ),
    )

    def find_span_from(hit: Column, i: Column) -> Column:
        # A valid span has at most max_span hits and ends where the last unseen term first appears.
        lookahead = F.slice("hits", i + 1, max_span)
        distinct_terms = array_distinct(lookahead["term"])
        end_index = array_position(
            lookahead["term"], get(distinct_terms, col("n_terms") - 1)
        )
        span = get(lookahead["at"], end_index.cast("int") - 1) - hit["at"] + 1
        candidate = struct(span.alias("span"), hit["at"].alias("start_position"))
        return when(span <= max_span, candidate)

    search_terms = explode_query_terms(searches, ["near"]).filter(
        col("n_terms") <= max_span
    )
    return (
        _find_fields_with_all_terms(index, search_terms)
        .select(*MATCH_KEYS, "n_terms", select_once(hits=sort_array(flatten(hits))))
        .select(
            *MATCH_KEYS, select_once(best=array_min(transform("hits", find_span_from)))
        )
        .filter(col("best").isNotNull())
        .select(*MATCH_KEYS, "best.*")
    )

"""Fuzzy search, spelling correction and prefix completion.

Query substrings are joined to substrings of dictionary terms. This avoids comparing each query with
the whole vocabulary, and only the postings of matching terms are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    startswith,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from lexmill.functions.text import extract_terms
from lexmill.operators.ranking import first_per_group, top_k_per_group
from lexmill.operators.search.index import SearchIndex
from lexmill.operators.search.matching import selected_fields, explode_query_terms
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize

# Maximum edit distance plus one, so at least one segment of a matching term is unchanged.
N_SEGMENTS = 3

# Maximum number of leading characters used as the join key for prefixes.
SEGMENT_KEY_LENGTH = 3


def _max_edit_distance(length: Column) -> Column:
    return when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def _extract_segment(text_col: str, shift: Column | int = 0) -> Column:
    """Extract segment ``piece_no`` of ``text_col``, using the offsets for a term of ``length``."""
    start, end = (
        floor((col("piece_no") + i) * col("length") / N_SEGMENTS) for i in (0, 1)
    )
    return substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _find_fuzzy_terms(index: SearchIndex, query_terms: DataFrame) -> DataFrame:
    """Return the dictionary terms that fuzzy-match each ``typed`` term, with their ``distance``.

    The maximum edit distance is 0 for query terms of up to two characters, 1 for up to five, and 2
    otherwise. Two edits leave one of a term's three segments intact, shifted by at most two
    positions. Candidates are therefore generated by joining on segments (Li et al., 2011), and the
    Levenshtein distance is computed only for those candidates.
    """
    max_edits = col("edits")
    offsets = sequence(-col("edits"), "edits")
    segment_numbers = explode(lit(list(range(N_SEGMENTS))))
    query_segments = (
        query_terms.select("search_id", "field", col("term").alias("typed"))
        .withColumn("edits", _max_edit_distance(F.length("typed")))
        .withColumn(
            "length", explode(transform(offsets, lambda x: F.length("typed") + x))
        )
        .withColumn("piece_no", segment_numbers)
        .withColumn("shift", explode(offsets))
        .withColumn("piece", _extract_segment("typed", col("shift")))
    )
    term_segments = (
        index.dictionary.select("field", "term", "df")
        .select(
            "*", F.length("term").alias("length"), segment_numbers.alias("piece_no")
        )
        .withColumn("piece", _extract_segment("term"))
    )
    matches = (
        skew_join(
            term_segments,
            materialize(query_segments),
            ["field", "length", "piece_no", "piece"],
        )
        .withColumn("distance", levenshtein("typed", "term"))
        .filter(col("distance") <= max_edits)
    )
    return matches.select(
        "search_id", "typed", "field", "term", "df", "distance"
    ).distinct()


def match_fuzzy(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, id, term, distance)``: the closest term per case and fuzzy search."""
    return (
        index.find(_find_fuzzy_terms(index, explode_query_terms(searches, ["fuzzy"])))
        .groupBy("search_id", "id")
        .agg(F.min(struct("distance", "term")).alias("best"))
        .select("search_id", "id", "best.term", "best.distance")
    )


def suggest_corrections(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Suggest a correction for each query term that appears in none of the selected fields.

    Picks the fuzzy match with the smallest edit distance, breaking ties by highest case count.
    Returns ``(search_id, typed, term, distance, n_cases)``.
    """
    query_terms = explode_query_terms(
        searches, ["any", "all", "phrase", "near", "fuzzy"]
    )
    min_distance = F.min("distance").over(Window.partitionBy("search_id", "typed"))
    matches = _find_fuzzy_terms(index, query_terms).withColumn("least", min_distance)
    candidates = (
        index.find(
            matches.filter((col("distance") == col("least")) & (col("least") > 0))
        )
        .groupBy("search_id", "typed", "term", "distance")
        .agg(count_distinct("id").alias("n_cases"))
    )
    return first_per_group(
        candidates, ["search_id", "typed"], [desc("n_cases"), "term"]
    )


def complete_prefixes(index: SearchIndex, searches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` completions of each ``prefix`` search's last term, by case count.

    A term's case count is bounded below by its maximum ``df`` across the selected fields and above
    by their sum. Terms are pruned with these bounds before any postings are read.
    """
    prefixes = (
        searches.filter(col("kind") == "prefix")
        .select(
            "search_id",
            try_element_at(extract_terms("query_text"), lit(-1)).alias("prefix"),
            explode(selected_fields()).alias("field"),
        )
        .withColumn("lead", left("prefix", lit(SEGMENT_KEY_LENGTH)))
    )
    key_lengths = sequence(lit(1), least(F.length("term"), lit(SEGMENT_KEY_LENGTH)))
    terms = index.dictionary.select(
        "field", "term", "df", explode(key_lengths).alias("length")
    )
    terms = terms.withColumn("lead", left("term", "length"))
    completions = materialize(
        skew_join(terms, materialize(prefixes), ["field", "lead"])
        .filter(startswith("term", "prefix"))
        .groupBy("search_id", "term")
        .agg(
            F.max("df").alias("at_least"),
            F.sum("df").alias("at_most"),
            collect_list(struct("field", "df")).alias("entries"),
        )
    )
    top_by_bound = top_k_per_group(completions, ["search_id"], [desc("at_least")], k)
    cutoffs = materialize(
        top_by_bound.groupBy("search_id").agg(F.min("at_least").alias("bar"))
    )
    eligible = skew_join(completions, cutoffs, ["search_id"]).filter(
        col("at_most") >= col("bar")
    )
    candidates = (
        index.find(eligible.select("search_id", "term", inline("entries")))
        .groupBy("search_id", "term")
        .agg(count_distinct("id").alias("n_cases"))
    )
    top_terms = top_k_per_group(candidates, ["search_id"], [desc("n_cases"), "term"], k)
    return top_terms.select("search_id", "rank", "term", "n_cases")

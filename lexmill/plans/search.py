"""Jobs that build and query the inverted index.

Search jobs use the stored ``collection`` if one is given. Otherwise they first build one from the
data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from lexmill.functions.case_fields import CASE_FIELDS
from lexmill.operators.cases import parsing
from lexmill.operators.cases.catchphrases import case_labels
from lexmill.operators.cases.collection import Collection
from lexmill.operators.search import matching, positional, relevance, spelling
from lexmill.operators.search.index import SearchIndex, describe_fields, build_postings
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_choice
from lexmill.plans.inputs import (
    read_enriched_cases,
    read_parsed_cases,
    build_enriched_collection,
    untagged_collection,
)
from lexmill.sources.scratch import materialize
from lexmill.sources.tables import SCHEMAS, read_table


def _open_or_build_collection(
    spark: SparkSession, data_dir: str, collection: str | None
) -> Collection:
    return (
        Collection(spark, collection)
        if collection
        else build_enriched_collection(spark, data_dir)
    )


def _index(spark: SparkSession, data_dir: str, collection: str | None) -> SearchIndex:
    return _open_or_build_collection(spark, data_dir, collection).index()


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def search_collection(
    spark: SparkSession,
    collection: str,
    query_text: str,
    *,
    fields: str = "",
    require_all: bool = False,
    k: int = 10,
) -> DataFrame:
    """Return a query's top ``k`` cases. ``fields`` is comma-separated, e.g. ``person,location``."""
    search_fields = fields.split(",") if fields else []
    for field in search_fields:
        require_choice("a field", field, CASE_FIELDS)
    search_row = (0, "all" if require_all else "any", query_text, search_fields)
    searches = spark.createDataFrame([search_row], SCHEMAS["saved_searches"])
    hits = relevance.rank_matches(Collection(spark, collection).index(), searches, k)
    return hits.drop("search_id").orderBy("rank")


def build_inverted_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the postings by field and term, overwriting any existing index."""
    return (
        build_enriched_collection(spark, data_dir, output)
        .index()
        .postings.drop("positions")
    )


def index_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document count, length and vocabulary size for each field."""
    return describe_fields(build_postings(read_enriched_cases(spark, data_dir)))


def search_terms(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Find cases that contain any or all terms of each saved keyword or entity search."""
    return matching.match_terms(
        _index(spark, data_dir, collection), _read_saved_searches(spark, data_dir)
    )


def search_top_k(
    spark: SparkSession, data_dir: str, *, k: int = 10, collection: str | None = None
) -> DataFrame:
    """Return the top ``k`` cases by BM25 score for each saved keyword search."""
    index = _index(spark, data_dir, collection)
    return relevance.rank_matches(index, _read_saved_searches(spark, data_dir), k)


def search_query_string(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Find cases that match each saved query string, such as ``+person:name -word``."""
    index = _index(spark, data_dir, collection)
    return matching.match_query_strings(index, _read_saved_searches(spark, data_dir))


def search_phrase(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Find cases that contain an exact match for each saved phrase."""
    return positional.match_phrases(
        _index(spark, data_dir, collection), _read_saved_searches(spark, data_dir)
    )


def search_proximity(
    spark: SparkSession,
    data_dir: str,
    *,
    max_span: int = 10,
    collection: str | None = None,
) -> DataFrame:
    """Find cases with all terms of a saved search within ``max_span`` positions, in any order."""
    index = _index(spark, data_dir, collection)
    return positional.match_proximity(
        index, _read_saved_searches(spark, data_dir), max_span
    )


def search_fuzzy(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Find cases for each saved search, using fuzzy matching to tolerate misspellings."""
    return spelling.match_fuzzy(
        _index(spark, data_dir, collection), _read_saved_searches(spark, data_dir)
    )


def suggest_spellings(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Suggest a spelling correction for each saved search term that has no matches."""
    return spelling.suggest_corrections(
        _index(spark, data_dir, collection), _read_saved_searches(spark, data_dir)
    )


def suggest_terms(
    spark: SparkSession, data_dir: str, *, k: int = 10, collection: str | None = None
) -> DataFrame:
    """Autocomplete each saved prefix with the top ``k`` indexed terms by document frequency."""
    index = _index(spark, data_dir, collection)
    return spelling.complete_prefixes(index, _read_saved_searches(spark, data_dir), k)


def search_entity_facets(
    spark: SparkSession, data_dir: str, *, k: int = 5, collection: str | None = None
) -> DataFrame:
    """Return the most frequent persons, locations and organizations in each saved search's hits."""
    case_collection = _open_or_build_collection(spark, data_dir, collection)
    matches = matching.match_terms(
        case_collection.index(), _read_saved_searches(spark, data_dir)
    )
    return relevance.compute_entity_facets(matches, case_collection.cases(), k)


def search_snippets(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return each ranked hit with its best-matching sentence as a snippet.

    The stored text has no sentence boundaries, so source files are re-read, but only for the hits.
    """
    case_collection = build_enriched_collection(spark, data_dir)
    searches = _read_saved_searches(spark, data_dir)
    hits = relevance.rank_matches(case_collection.index(), searches, k)
    hits = materialize(
        hits.join(case_collection.versions().select("id", "file_id"), "id")
    )
    files = parsing.filter_case_files(read_table(spark, data_dir, "case_files"))
    files = skew_join(files, hits.select("file_id"), ["file_id"], "left_semi")
    return relevance.add_snippets(hits, searches, parsing.parse_files(files))


def search_significant_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    min_cases: int = 3,
    collection: str | None = None,
) -> DataFrame:
    """Find terms overrepresented in each saved search's matches, for query refinement."""
    case_collection = _open_or_build_collection(spark, data_dir, collection)
    searches = _read_saved_searches(spark, data_dir)
    n_cases = case_collection.cases().count()
    return relevance.find_significant_terms(
        case_collection.index(), searches, n_cases, min_cases, k
    )


def search_more_like_this(
    spark: SparkSession, data_dir: str, *, k: int = 10, collection: str | None = None
) -> DataFrame:
    """Find the cases most similar to the top hit of each saved search."""
    index = _index(spark, data_dir, collection)
    seeds = relevance.rank_matches(
        index, _read_saved_searches(spark, data_dir), 1
    ).select("id")
    return relevance.more_like_this(index, seeds, k)


def search_rank_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    min_cases: int = 3,
    collection: str | None = None,
) -> DataFrame:
    """Evaluate ranking quality, using catchphrases as queries and their cases as ground truth."""
    case_collection = (
        Collection(spark, collection)
        if collection
        else untagged_collection(spark, data_dir)
    )
    ground_truth = read_parsed_cases(spark, data_dir).select(
        "id", explode(case_labels()).alias("label")
    )
    return relevance.evaluate_ranking(
        case_collection.index(), ground_truth, min_cases, k
    )

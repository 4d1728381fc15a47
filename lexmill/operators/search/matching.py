"""Saved searches: term queries and boolean queries with required, prohibited and field clauses.

Searches are rows of a table and are all evaluated in a single pass over the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lexmill.functions.case_fields import CASE_FIELDS
from lexmill.functions.text import extract_terms
from lexmill.operators.search.index import SearchIndex

# Clause syntax: an optional +/- sign, an optional "field:" prefix, then the text.
CLAUSE_PATTERN = r"(?s)\A([+-]?)([^:]*:)?(.*)"


def selected_fields() -> Column:
    """Return the case fields listed in ``search_fields``, or all eight if it is null or empty."""
    all_fields = lit(list(CASE_FIELDS))
    requested_fields = array_intersect(all_fields, "search_fields")
    return when(size("search_fields") > 0, requested_fields).otherwise(all_fields)


def query_terms() -> Column:
    """Return the distinct terms in a search's ``query_text``."""
    return array_distinct(extract_terms("query_text"))


def explode_query_terms(
    searches: DataFrame, kinds: list[str], in_order: bool = False
) -> DataFrame:
    """Explode searches of the given kinds into ``(search_id, kind, n_terms, offset, term, field)``.

    Terms are deduplicated unless ``in_order`` is set, as it is for phrase queries.
    """
    terms = extract_terms("query_text") if in_order else query_terms()
    return (
        searches.filter(col("kind").isin(kinds))
        .select(
            "search_id",
            "kind",
            size(terms).alias("n_terms"),
            posexplode(terms).alias("offset", "term"),
            selected_fields().alias("field"),
        )
        .withColumn("field", explode("field"))
    )


def filter_matching_documents(
    hits: DataFrame, keys: list[str], *extra_aggregates: Column
) -> DataFrame:
    """Group term hits by document, requiring one term for ``any`` and every term for ``all``."""
    matched_terms = count_distinct("offset").cast("int").alias("matched_terms")
    return (
        hits.groupBy("search_id", "kind", "n_terms", *keys)
        .agg(matched_terms, *extra_aggregates)
        .filter((col("kind") == "any") | (col("matched_terms") == col("n_terms")))
        .drop("kind", "n_terms")
    )


def match_terms(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, id, matched_terms)`` for ``any`` and ``all`` searches."""
    return filter_matching_documents(
        index.find(explode_query_terms(searches, ["any", "all"])), ["id"]
    )


def _parse_clause(text: Column) -> Column:
    sign, prefix, body = (
        regexp_extract(text, CLAUSE_PATTERN, group) for group in (1, 2, 3)
    )
    explicit_fields = array(substring_index(prefix, ":", 1))
    fields = when(prefix == "", selected_fields()).otherwise(explicit_fields)
    return struct(
        sign.alias("sign"), fields.alias("fields"), extract_terms(body).alias("terms")
    )


def match_query_strings(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, id, clauses_hit)`` for ``query`` searches, such as ``+person:x -y z``.

    A case must match every ``+`` clause, no ``-`` clause, and at least one clause overall.
    """
    parsed_clauses = transform(split("query_text", " "), _parse_clause)
    clauses = F.filter(parsed_clauses, lambda clause: size(clause["terms"]) > 0)
    required_clauses = F.filter("clauses", lambda clause: clause["sign"] == "+")
    search_terms = (
        searches.filter(col("kind") == "query")
        .withColumn("clauses", clauses)
        .select(
            "search_id",
            size(required_clauses).alias("n_required"),
            posexplode("clauses").alias("clause_no", "clause"),
        )
        .select("*", "clause.sign", explode("clause.terms").alias("term"))
        .withColumn("field", explode("clause.fields"))
        .drop("clause")
    )
    return (
        index.find(search_terms)
        .select("search_id", "n_required", "id", "clause_no", "sign")
        .distinct()
        .groupBy("search_id", "n_required", "id")
        .agg(
            count("*").cast("int").alias("clauses_hit"),
            count_if(col("sign") == "+").alias("required_hit"),
            count_if(col("sign") == "-").alias("forbidden_hit"),
        )
        .filter(
            (col("required_hit") == col("n_required")) & (col("forbidden_hit") == 0)
        )
        .select("search_id", "id", "clauses_hit")
    )

"""Positional inverted index that maps each term to its cases, fields and positions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
)

from lexmill.functions.arrays import indexes_where, explode_labelled, select_once
from lexmill.functions.case_fields import CASE_FIELDS, field_text
from lexmill.functions.text import extract_terms
from lexmill.operators.skew import skew_join
from lexmill.sources.pruning import prune_by_values
from lexmill.sources.scratch import materialize

TERM_STAT_COLUMNS = ("df", "total_terms", "n_first")


def analyze(
    cases: DataFrame, fields: Sequence[str] = CASE_FIELDS, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Tokenize fields into ``(*keys, field, terms)``, in order, with no stemming or stop list."""
    field_texts = explode_labelled({field: field_text(field) for field in fields})
    unpivoted = cases.select(*keys, field_texts.alias("field", "text"))
    return unpivoted.select(*keys, "field", select_once(terms=extract_terms("text")))


def build_postings(cases: DataFrame, fields: Sequence[str] = CASE_FIELDS) -> DataFrame:
    """Build ``(field, term, id, tf, field_len, positions)`` postings with 1-based positions.

    Each field's terms are sorted and split into runs within one row, which avoids a shuffle.
    """
    sorted_tokens = col("placed")
    run_ends = col("ends")
    positions = sequence(lit(1), size("terms")).alias("position")

    def is_run_end(i: Column) -> Column:
        return ~sorted_tokens[i]["terms"].eqNullSafe(get(sorted_tokens, i + 1)["terms"])

    term_runs = (
        analyze(cases, fields)
        .filter(size("terms") > 0)
        .select(
            "id",
            "field",
            select_once(placed=sort_array(arrays_zip("terms", positions))),
        )
        .select("*", select_once(ends=indexes_where(sorted_tokens, is_run_end)))
        .select("*", posexplode(run_ends).alias("run", "end"))
    )
    run_start = coalesce(get(run_ends, col("run") - 1) + 1, lit(0))
    term_freq = col("end") - run_start + 1
    return term_runs.select(
        "field",
        get(sorted_tokens, col("end"))["terms"].alias("term"),
        "id",
        term_freq.cast("bigint").alias("tf"),
        size(sorted_tokens).cast("bigint").alias("field_len"),
        F.slice(sorted_tokens, run_start + 1, term_freq)["position"].alias("positions"),
    )


def _term_stat_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``TERM_STAT_COLUMNS``.

    These are a term's document frequency, total occurrences and occurrences at position 1. Each
    non-empty field has exactly one first term, so ``n_first`` sums to the field's document count.
    """
    aggregates = count("*"), F.sum("tf"), count_if(get("positions", 0) == 1)
    return [
        aggregate.alias(name) for name, aggregate in zip(TERM_STAT_COLUMNS, aggregates)
    ]


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Return ``(field, term, df, total_terms, n_first)`` for each field and term."""
    return postings.groupBy("field", "term").agg(*_term_stat_aggregates())


def compute_field_statistics(
    dictionary: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return ``(field, n_docs, total_terms, *extra_aggregates, avg_len)`` per field.

    All eight fields are included, even empty ones.
    """
    field_totals = dictionary.groupBy("field").agg(
        F.sum("n_first").alias("n_docs"),
        F.sum("total_terms").alias("total_terms"),
        *extra_aggregates,
    )
    field_column = explode(lit(list(CASE_FIELDS))).alias("field")
    all_fields = dictionary.sparkSession.range(1, numPartitions=1).select(field_column)
    field_stats = all_fields.join(field_totals, "field", "left").fillna(0)
    return field_stats.withColumn("avg_len", try_divide("total_terms", "n_docs"))


def describe_fields(postings: DataFrame) -> DataFrame:
    """Report document count, length and vocabulary size for all eight fields, even empty ones."""
    max_field_len = F.max("field_len").alias("field_len")
    term_stats = postings.groupBy("field", "term").agg(
        *_term_stat_aggregates(), max_field_len
    )
    return compute_field_statistics(
        term_stats,
        count("*").alias("distinct_terms"),
        F.max("field_len").alias("max_len"),
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(field, term, id, old_tf, new_tf)`` for postings whose term frequency differs."""
    join_keys = ["field", "term", "id"]
    return (
        old.select(*join_keys, col("tf").alias("old_tf"))
        .join(new.select(*join_keys, col("tf").alias("new_tf")), join_keys, "full")
        .fillna(0)
        .filter(col("old_tf") != col("new_tf"))
    )


@dataclass(frozen=True)
class SearchIndex:
    """A stored inverted index: ``postings``, the term ``dictionary`` and ``field_stats``.

    Each postings file covers a narrow range of terms, so lookups can skip most files.
    """

    postings: DataFrame
    dictionary: DataFrame
    field_stats: DataFrame

    def entries(self, search_terms: DataFrame) -> DataFrame:
        """Filter ``(field, term, ...)`` rows to indexed terms and add document frequency ``df``."""
        search_terms = materialize(search_terms)
        doc_freqs = prune_by_values(self.dictionary, "term", search_terms).select(
            "field", "term", "df"
        )
        return search_terms.join(doc_freqs, ["field", "term"])

    def find(self, search_terms: DataFrame) -> DataFrame:
        """Join ``(field, term, ...)`` rows with their postings."""
        search_terms, weight = materialize(search_terms), (
            "df" if "df" in search_terms.columns else None
        )
        postings = prune_by_values(self.postings, "term", search_terms)
        return skew_join(postings, search_terms, ["field", "term"], weight=weight)

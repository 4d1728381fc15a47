"""Relevance ranking and search result enrichment: snippets, facets and similar cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    least,
    lit,
    log,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

from lexmill.functions.arrays import select_once
from lexmill.functions.text import strip_control_chars, extract_terms
from lexmill.operators.entities.lists import entity_mentions
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.search.index import SearchIndex
from lexmill.operators.search.matching import (
    match_terms,
    query_terms,
    explode_query_terms,
)
from lexmill.operators.similarity.cosine import compute_tfidf_weights
from lexmill.operators.similarity.products import blocks_of, deal_cells, top_products
from lexmill.operators.similarity.top_cosines import most_similar
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize


def rank_matches(
    index: SearchIndex, searches: DataFrame, k: int, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return ``(search_id, rank, id, score)`` for the top ``k`` hits per ``any`` or ``all`` search.

    The score is BM25 with a non-negative IDF, summed over the query terms and selected fields.
    Each posting is weighted and shuffled once, regardless of how many searches use its term.
    """
    indexed_terms = materialize(
        index.entries(explode_query_terms(searches, ["any", "all"]))
    )
    entries = indexed_terms.groupBy("field", "term", "df").count()
    n_query_terms, n_postings = (
        entries.agg(F.sum("count"), F.sum("df")).fillna(0).first()
    )
    field_term = concat_ws(":", "field", "term").alias("term")
    query_weights = indexed_terms.select(
        struct("search_id", "kind", "n_terms").alias("id"),
        field_term,
        lit(1.0).alias("weight"),
        col("offset").alias("clause"),
        when(col("kind") == "all", col("n_terms")).otherwise(0).alias("needs"),
    )

    doc_freq, term_freq = col("df"), col("tf")
    idf = log(1 + (col("n_docs") - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (1 - b + b * col("field_len") / col("avg_len"))
    weight = (idf * (k1 + 1) * term_freq / (term_freq + length_norm)).alias("weight")
    doc_weights = index.find(entries.join(index.field_stats, "field")).select(
        "id", field_term, weight
    )
    query_blocks = materialize(blocks_of(deal_cells(query_weights, n_query_terms)))
    top_scores = top_products(
        query_blocks, blocks_of(deal_cells(doc_weights, n_postings)), k, places=6
    )
    matches = top_scores.select(
        "seed_id.search_id", "id", F.round("score", 6).alias("score")
    )
    ranked = top_k_per_group(matches, ["search_id"], [desc("score"), "id"], k)
    return ranked.select("search_id", "rank", "id", "score")


def add_snippets(
    hits: DataFrame, searches: DataFrame, parsed_cases: DataFrame
) -> DataFrame:
    """Add a snippet to each hit: the case's earliest sentence that matches the most query terms."""
    cleaned_sentences = transform("parts.sentence", strip_control_chars)
    sentences = parsed_cases.select("id", cleaned_sentences.alias("sentences"))
    hits_with_terms = hits.join(
        searches.select("search_id", query_terms().alias("asked")), "search_id"
    )
    match_counts = transform(
        "sentences", lambda text: size(array_intersect(extract_terms(text), "asked"))
    )
    max_matches = coalesce(array_max("counts"), lit(0))
    sentence_no = when(
        max_matches > 0, array_position("counts", max_matches).cast("int")
    )
    return (
        hits_with_terms.join(sentences, "id")
        .select("*", select_once(counts=match_counts))
        .select(
            "search_id",
            "rank",
            "id",
            sentence_no.alias("sentence_no"),
            get("sentences", sentence_no - 1).alias("snippet"),
            max_matches.alias("matched_terms"),
        )
    )


def _count_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("search_id").agg(count("*").alias("n_matches"))


def compute_entity_facets(matches: DataFrame, cases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entities per search and entity kind, by number of matching cases."""
    matches = materialize(matches.select("search_id", "id"))
    entity_counts = (
        matches.join(entity_mentions(cases), "id")
        .groupBy("search_id", "kind", "entity")
        .agg(count("*").alias("n_cases"))
    )
    top_entities = top_k_per_group(
        entity_counts, ["search_id", "kind"], [desc("n_cases"), "entity"], k
    )
    return top_entities.join(_count_matches(matches), "search_id").select(
        "search_id", "kind", "rank", "entity", "n_cases", "n_matches"
    )


def _get_sentence_term_frequencies(index: SearchIndex) -> DataFrame:
    return index.postings.filter(col("field") == "sentences").select("id", "term", "tf")


def _get_sentence_doc_frequencies(index: SearchIndex) -> DataFrame:
    return index.dictionary.filter(col("field") == "sentences").select("term", "df")


def find_significant_terms(
    index: SearchIndex, searches: DataFrame, n_cases: int, min_cases: int, k: int
) -> DataFrame:
    """Return the ``k`` non-query terms most overrepresented in each search's matches.

    The score is ``(f - b) * f / b``, where ``f`` (foreground) and ``b`` (background) are the
    fractions of matching cases and of all ``n_cases`` whose sentences contain the term.
    """
    matches = materialize(match_terms(index, searches).select("search_id", "id"))
    term_freqs = _get_sentence_term_frequencies(index)
    background_counts = _get_sentence_doc_frequencies(index).toDF("term", "all_cases")
    search_terms = searches.select("search_id", query_terms().alias("asked"))
    match_counts = materialize(_count_matches(matches).join(search_terms, "search_id"))
    foreground_counts = materialize(
        term_freqs.join(matches, "id")
        .groupBy("search_id", "term")
        .agg(count("*").alias("match_cases"))
        .filter(col("match_cases") >= min_cases)
    )
    fg_rate = col("match_cases") / col("n_matches")
    bg_rate = col("all_cases") / n_cases
    candidates = (
        skew_join(foreground_counts, match_counts, ["search_id"])
        .join(background_counts, "term")
        .filter((fg_rate > bg_rate) & ~array_contains("asked", col("term")))
        .withColumn("score", F.round((fg_rate - bg_rate) * fg_rate / bg_rate, 6))
    )
    top_terms = top_k_per_group(candidates, ["search_id"], [desc("score"), "term"], k)
    return top_terms.select(
        "search_id", "rank", "term", "match_cases", "all_cases", "score"
    )


def more_like_this(index: SearchIndex, seeds: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` cases most similar to each seed ``id``, by TF-IDF over their sentences."""
    return most_similar(
        compute_tfidf_weights(_get_sentence_term_frequencies(index)), seeds, k
    )


def evaluate_ranking(
    index: SearchIndex, labels: DataFrame, min_cases: int, k: int
) -> DataFrame:
    """Evaluate top-``k`` ranking quality, using each label as a query on the sentences field.

    ``labels`` holds unique ``(id, label)`` pairs that define relevance. For each label with at
    least ``min_cases`` cases, returns the relevant case and hit counts, reciprocal rank and NDCG.
    """
    labels = materialize(labels.select(col("label").alias("search_id"), "id"))
    label_counts = materialize(
        labels.groupBy("search_id").count().filter(col("count") >= min_cases)
    )
    query_columns = {"kind": lit("any"), "query_text": col("search_id")}
    searches = label_counts.withColumns(
        query_columns | {"search_fields": lit(["sentences"])}
    )

    def discounted_gain(rank: Column) -> Column:
        return 1 / log2(rank + 1)

    relevant_rank = when(col("relevant"), col("rank"))
    metrics = (
        rank_matches(index, searches, k)
        .join(labels.withColumn("relevant", lit(True)), ["search_id", "id"], "left")
        .groupBy("search_id")
        .agg(
            count("*").cast("int").alias("n_hits"),
            count(relevant_rank).cast("int").alias("n_relevant_hits"),
            (1 / F.min(relevant_rank)).alias("reciprocal_rank"),
            F.sum(discounted_gain(relevant_rank)).alias("ndcg"),
        )
    )
    ideal_ranks = sequence(lit(1), least("count", lit(k)))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    return (
        label_counts.join(metrics, "search_id", "left")
        .fillna(0)
        .withColumn("ndcg", col("ndcg") / ideal_dcg)
        .withColumnsRenamed({"search_id": "label", "count": "n_relevant"})
    )

"""Text corpus jobs: n-gram indexing and analyses based on n-gram counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmill.functions.clock import midnight
from lexmill.operators.corpus import ngrams, passages, sketches, statistics
from lexmill.operators.corpus.language_model import TrigramModel
from lexmill.operators.corpus.maximal_phrases import maximal_phrases
from lexmill.operators.corpus.store import NgramStore
from lexmill.operators.similarity.jaccard import find_jaccard_pairs
from lexmill.operators.validation import require_positive
from lexmill.sources.filesystem import escape_glob, require_new_path
from lexmill.sources.scratch import materialize, resolve_output_path
from lexmill.sources.sinks import write_lines, write_table
from lexmill.sources.tables import InputFormat, read_input, read_table, table_path


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _is_added_since(start_date: date) -> Column:
    return col("added_at").isNotNull() & (col("added_at") >= midnight(start_date))


def build_ngram_index(
    spark: SparkSession,
    n: int,
    min_count: int,
    input_path: str,
    output: str,
    *,
    input_format: InputFormat = "files",
    recursive: bool = False,
) -> DataFrame:
    """Index the n-grams in a directory of text files, and write the index as sorted text.

    Each output line has an n-gram, its count and the files containing it, separated by tabs. With
    ``input_format="table"``, the input is a table of text lines. With ``recursive``, subdirectories
    are also read, and files with the same name count as one source. The output directory must not
    exist. Returns the entries as ``(ngram, freq, sources)``.
    """
    require_positive(n=n)
    lines = read_input(spark, input_path, "corpus_lines", input_format, recursive)
    require_new_path(spark, output)
    entries = materialize(ngrams.build_index_entries(lines, n, min_count))
    write_lines(entries, ngrams.format_index_entry(), output, order_by=["ngram"])
    return entries


def add_text_load(
    spark: SparkSession,
    input_path: str,
    index: str,
    load_id: str,
    *,
    n: int = 3,
    min_count: int = 3,
    input_format: InputFormat = "files",
) -> DataFrame:
    """Merge new text into a stored n-gram index and report changes. Idempotent per ``load_id``."""
    store = NgramStore(spark, index, n)
    store.add(load_id, read_input(spark, input_path, "corpus_lines", input_format))
    return store.changes(load_id, min_count)


def ngram_index(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 5,
    min_count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Index the n-grams that occur at least ``min_count`` times, with counts and source files."""
    input_path = table_path(data_dir, "corpus_lines")
    output = resolve_output_path(spark, output)
    return build_ngram_index(
        spark, n, min_count, input_path, output, input_format="table"
    )


def ngram_index_from_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "documents",
    text: str = "text",
    source: str = "source",
    n: int = 3,
    min_count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Build an n-gram index from any table of multi-line documents and write it as a table."""
    documents = spark.read.parquet(escape_glob(table_path(data_dir, table)))
    entries = ngrams.build_index_entries(documents, n, min_count, text, source)
    return write_table(entries, resolve_output_path(spark, output))


def ngram_index_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = date(2025, 3, 24),
    n: int = 3,
    min_count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Index the lines added before ``new_from``, merge the rest, and report the changed entries."""
    lines = _read_corpus(spark, data_dir)
    is_new = _is_added_since(new_from)
    store = NgramStore(spark, resolve_output_path(spark, output), n)
    store.add(f"before {new_from}", lines.filter(~is_new))
    store.add(f"from {new_from}", lines.filter(is_new))
    return store.changes(f"from {new_from}", min_count)


def ngram_source_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 2,
    min_count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write the n-gram index with one row per n-gram and file, sorted by n-gram."""
    counts = ngrams.source_counts(_read_corpus(spark, data_dir), n, min_count)
    return write_table(
        counts.orderBy("ngram", "source"), resolve_output_path(spark, output)
    )


def ngram_counts_all_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    max_n: int = 5,
    min_count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write n-gram counts for every order from 1 to ``max_n``, partitioned by ``n``."""
    counts = ngrams.count_ngrams_up_to(_read_corpus(spark, data_dir), max_n, min_count)
    return write_table(counts, resolve_output_path(spark, output), partition_by=["n"])


def ngram_count_spectrum(
    spark: SparkSession, data_dir: str, *, max_n: int = 5
) -> DataFrame:
    """Compute the index size for each combination of n and minimum count."""
    return statistics.frequency_spectrum(_read_corpus(spark, data_dir), max_n)


def ngram_collocations(
    spark: SparkSession, data_dir: str, *, min_count: int = 5
) -> DataFrame:
    """Score bigrams by how much more often they occur than expected by chance."""
    return statistics.collocations(_read_corpus(spark, data_dir), min_count)


def ngram_next_words(
    spark: SparkSession, data_dir: str, *, n: int = 3, min_count: int = 3, k: int = 3
) -> DataFrame:
    """Build an autocomplete table of the ``k`` most likely next words for each frequent context."""
    return statistics.top_next_words(_read_corpus(spark, data_dir), n, min_count, k)


def ngram_concordance(
    spark: SparkSession, data_dir: str, *, context: int = 5
) -> DataFrame:
    """Return every occurrence of each saved phrase in the corpus, with its surrounding words."""
    phrases = read_table(spark, data_dir, "saved_searches").filter(
        col("kind") == "phrase"
    )
    return passages.concordance(_read_corpus(spark, data_dir), phrases, context)


def ngram_trends(
    spark: SparkSession, data_dir: str, *, n: int = 3, min_count: int = 3, k: int = 20
) -> DataFrame:
    """Return the phrases with the largest increase in usage in each week's new text."""
    return statistics.weekly_trends(_read_corpus(spark, data_dir), n, min_count, k)


def source_keyphrases(
    spark: SparkSession, data_dir: str, *, n: int = 2, min_count: int = 2, k: int = 10
) -> DataFrame:
    """Return the most distinctive phrases in each file."""
    return statistics.keyphrases(_read_corpus(spark, data_dir), n, min_count, k)


def source_overlap(
    spark: SparkSession, data_dir: str, *, n: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find file pairs whose n-gram sets have a Jaccard similarity of at least ``threshold``."""
    occurrences = ngrams.ngram_occurrences(_read_corpus(spark, data_dir), n)
    pairs = find_jaccard_pairs(
        occurrences.select("source", "ngram").toDF("owner", "item"), threshold
    )
    return pairs.toDF("source_a", "source_b", "shared_ngrams", "overlap")


def shared_passages(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Find the passages in each file whose text also appears in other files."""
    return passages.shared_passages(_read_corpus(spark, data_dir), n)


def maximal_frequent_phrases(
    spark: SparkSession, data_dir: str, *, min_count: int = 10
) -> DataFrame:
    """Find the frequent phrases in the corpus, each extended to its maximal length."""
    return maximal_phrases(_read_corpus(spark, data_dir), min_count)


def approx_distinct_ngrams(
    spark: SparkSession, data_dir: str, *, max_n: int = 5
) -> DataFrame:
    """Estimate the number of distinct n-grams, to size an index before building it."""
    return sketches.estimate_distinct(_read_corpus(spark, data_dir), max_n)


def approx_frequent_ngrams(
    spark: SparkSession, data_dir: str, *, n: int = 3, one_in: int = 5000
) -> DataFrame:
    """Estimate the most frequent n-grams with bounded error, without counting every rare n-gram."""
    return sketches.estimate_frequent(_read_corpus(spark, data_dir), n, one_in)


def ngram_language_model(
    spark: SparkSession,
    data_dir: str,
    *,
    discount: float = 0.75,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a smoothed trigram model, and return the trigrams seen in training."""
    model = TrigramModel(spark, resolve_output_path(spark, output))
    return model.fit(_read_corpus(spark, data_dir), discount).seen_trigrams()


def ngram_score_new_text(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = date(2025, 3, 24),
    model: str | None = None,
) -> DataFrame:
    """Return the probability of every trigram, seen or unseen, in lines added since ``new_from``.

    If no saved ``model`` is given, one is first fitted on the earlier lines.
    """
    lines = _read_corpus(spark, data_dir)
    is_new = _is_added_since(new_from)
    trigram_model = TrigramModel(spark, resolve_output_path(spark, model))
    if model is None:
        trigram_model.fit(lines.filter(~is_new))
    return trigram_model.score(lines.filter(is_new))

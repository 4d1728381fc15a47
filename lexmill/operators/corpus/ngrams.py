"""Extract, count and index word n-grams.

An n-gram is ``n`` consecutive tokens of one line, joined by single spaces. Overlapping n-grams and
repeated lines are all counted. Extraction stays within Spark codegen and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    xxhash64,
)

from lexmill.functions.arrays import index_range, indexes_where, select_once
from lexmill.functions.text import (
    LINE_BREAK_PATTERN,
    TOKEN_PATTERN,
    ngram_at,
    split_lines,
    whitespace_tokens,
)
from lexmill.operators.corpus.gathering import partition_occurrences
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize


def tokenize_lines(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each text into one row per line, replacing the text column with ``tokens``."""
    other_cols = [name for name in texts.columns if name != text_col]
    lines = texts.select(*other_cols, explode(split_lines(text_col)).alias("_line"))
    return lines.select(*other_cols, select_once(tokens=whitespace_tokens("_line")))


def tokenize_lines_with_offsets(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Like ``tokenize_lines``, but also add each line's token ``offset`` within its text."""
    other_cols = [name for name in texts.columns if name != text_col]
    items, line_ends = col("_items"), col("_ends")
    tokens_and_breaks = regexp_extract_all(
        concat(text_col, lit("\n")), lit(f"{TOKEN_PATTERN}|{LINE_BREAK_PATTERN}"), 0
    )
    lines = (
        texts.select(*other_cols, select_once(_items=tokens_and_breaks))
        .select(
            "*",
            select_once(
                _ends=indexes_where(items, lambda i: items[i].isin("\r", "\n"))
            ),
        )
        .select("*", posexplode(line_ends).alias("_number", "_end"))
    )
    line_start = coalesce(get(line_ends, col("_number") - 1) + 1, lit(0))
    tokens = F.slice(items, line_start + 1, col("_end") - line_start)
    return lines.select(
        *other_cols, select_once(offset=line_start - col("_number"), tokens=tokens)
    )


def filter_by_min_tokens(lines: DataFrame, n: int) -> DataFrame:
    """Keep the tokenized lines that have at least ``n`` tokens."""
    require_positive(n=n)
    return lines.filter(size("tokens") >= n)


def _starts(lines: DataFrame, n: Column | int) -> DataFrame:
    return lines.withColumn("start", explode(index_range(size("tokens") - n + 1)))


def explode_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """Explode tokenized lines into one row per ``ngram``, with its 0-based ``start`` in the line."""
    starts = _starts(filter_by_min_tokens(lines, n), n)
    return starts.withColumn("ngram", ngram_at("tokens", col("start"), n)).drop(
        "tokens"
    )


def ngram_occurrences(texts: DataFrame, n: int, text_col: str = "text") -> DataFrame:
    """Return one row per ``ngram`` occurrence in ``texts``."""
    return explode_ngrams(tokenize_lines(texts, text_col), n).drop("start")


def ngram_occurrences_up_to(texts: DataFrame, max_n: int) -> DataFrame:
    """Return one row per ``ngram`` occurrence for every length ``n`` from 1 to ``max_n``."""
    require_positive(max_n=max_n)
    lines = tokenize_lines(texts).withColumn("n", explode(sequence(lit(1), lit(max_n))))
    ngram = ngram_at("tokens", col("start"), col("n"))
    return _starts(lines, col("n")).withColumn("ngram", ngram).drop("tokens", "start")


def count_ngrams_by_tokens(texts: DataFrame, token_cols: Sequence[str]) -> DataFrame:
    """Compute the ``freq`` of every n-gram, with one column per token, named by ``token_cols``."""
    starts = _starts(tokenize_lines(texts.select("text")), len(token_cols))
    tokens = [
        get("tokens", col("start") + i).alias(name) for i, name in enumerate(token_cols)
    ]
    return starts.groupBy(*tokens).agg(count("*").alias("freq"))


def count_ngrams(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``freq`` of each n-gram, optionally grouped by ``group_cols``."""
    return occurrences.groupBy("ngram", *group_cols).agg(count("*").alias("freq"))


def frequent(entries: DataFrame, min_count: int) -> DataFrame:
    """Keep the entries that occur at least ``min_count`` times."""
    return entries.filter(col("freq") >= min_count)


def _with_ngram_hash(occurrences: DataFrame) -> DataFrame:
    # Spark sorts for windows and collect_set, and sorting is faster if the key starts with a hash.
    return occurrences.withColumn("_hash", xxhash64("ngram"))


def _drop_rare_hashes(
    occurrences: DataFrame, min_count: int, *group_cols: str
) -> DataFrame:
    """Prefilter occurrences by hash frequency, which is cheaper than aggregating rare n-grams."""
    if min_count <= 1:
        return occurrences
    hash_count = count("*").over(Window.partitionBy("_hash", *group_cols))
    return frequent(occurrences.withColumn("freq", hash_count), min_count).drop("freq")


def build_index_entries(
    texts: DataFrame,
    n: int,
    min_count: int = 1,
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``(ngram, freq, sources)`` for every n-gram that occurs at least ``min_count`` times.

    Each occurrence is shuffled once, and hot keys are pre-aggregated before the shuffle. An entry
    lists all its sources, so use ``source_counts`` if that list could be too large for one row.
    """
    require_positive(n=n)

    def aggregate_entries(occurrences: DataFrame) -> DataFrame:
        aggregations = count("*").alias("freq"), collect_set("source").alias("sources")
        return occurrences.groupBy("_hash", "ngram").agg(*aggregations).drop("_hash")

    corpus = texts.select(col(source_col).alias("source"), col(text_col).alias("text"))
    partitioned, skewed = partition_occurrences(
        corpus,
        octet_length("text"),
        lambda df: ngram_occurrences(df, n),
        xxhash64("ngram"),
    )
    entries = aggregate_entries(
        _drop_rare_hashes(_with_ngram_hash(partitioned), min_count)
    )
    if skewed is not None:
        entries = entries.union(aggregate_entries(_with_ngram_hash(skewed)))
    return frequent(entries, min_count).withColumn("sources", sort_array("sources"))


def format_index_entry(separator: str = " ") -> Column:
    """Format an index entry as tab-separated n-gram, count and ``separator``-joined sources."""
    return concat_ws("\t", "ngram", "freq", array_join("sources", separator))


def sum_over_sources(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate per-source counts into the total ``freq`` and ``n_sources`` of each n-gram."""
    return counts.groupBy(*group_cols, "ngram").agg(
        F.sum("freq").alias("freq"), count("*").alias("n_sources")
    )


def source_counts(texts: DataFrame, n: int, min_count: int) -> DataFrame:
    """Return the index in long format, ``(ngram, source, freq, total_freq)``, to bound row size."""
    counts = materialize(count_ngrams(ngram_occurrences(texts, n), "source"))
    totals = frequent(sum_over_sources(counts), min_count).withColumnRenamed(
        "freq", "total_freq"
    )
    return skew_join(counts, materialize(totals), ["ngram"], weight="n_sources").drop(
        "n_sources"
    )


def leading_bigram(ngram: Column | str) -> Column:
    """Return the first two tokens of a space-separated n-gram."""
    return substring_index(ngram, " ", 2)


def count_ngrams_up_to(texts: DataFrame, max_n: int, min_count: int) -> DataFrame:
    """Return ``(n, ngram, freq, n_sources)`` for frequent n-grams of all lengths up to ``max_n``.

    Only the longest n-gram at each position is shuffled, partitioned by its leading bigram. Shorter
    n-grams are then counted as its prefixes within the partition (Berberich and Bedathur, 2013).
    """
    require_positive(max_n=max_n)

    def extract_runs(df: DataFrame) -> DataFrame:
        run = ngram_at("tokens", col("start"), max_n)
        return _starts(tokenize_lines(df), 2).select("source", run.alias("run"))

    def explode_prefixes(runs: DataFrame) -> DataFrame:
        lengths = explode(sequence(lit(2), size(split("run", " "))))
        exploded = runs.withColumn("pair", leading_bigram("run")).withColumn(
            "n", lengths
        )
        return exploded.withColumn("ngram", expr("substring_index(run, ' ', n)"))

    def aggregate_totals(occurrences: DataFrame, *group_cols: str) -> DataFrame:
        return sum_over_sources(
            count_ngrams(occurrences, *group_cols, "n", "source"), *group_cols, "n"
        ).drop(*group_cols)

    texts = texts.select("source", "text")
    totals = aggregate_totals(ngram_occurrences_up_to(texts, 1))
    if max_n > 1:
        runs, skewed = partition_occurrences(
            texts, octet_length("text"), extract_runs, leading_bigram("run"), max_n
        )
        candidates = _drop_rare_hashes(
            _with_ngram_hash(explode_prefixes(runs)), min_count, "pair"
        )
        totals = totals.union(aggregate_totals(candidates, "pair"))
        if skewed is not None:
            totals = totals.union(aggregate_totals(explode_prefixes(skewed)))
    return frequent(totals, min_count)

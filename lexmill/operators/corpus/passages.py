"""Locate phrases in the corpus: concordances and passages shared between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    get,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)

from lexmill.functions.text import ngram_at, whitespace_tokens
from lexmill.operators.corpus.ngrams import (
    explode_ngrams,
    tokenize_lines_with_offsets,
    ngram_occurrences,
)
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize


def concordance(texts: DataFrame, searches: DataFrame, context_size: int) -> DataFrame:
    """Find every occurrence of each ``query_text``, with up to ``context_size`` tokens per side.

    All phrases are matched in a single scan. The join key is the phrase's first token, so each
    position is compared only with the phrases that start with its token.
    """
    phrases = searches.select(
        "search_id", whitespace_tokens("query_text").alias("phrase")
    )
    phrases = materialize(
        phrases.filter(size("phrase") > 0).withColumn("token", get("phrase", 0))
    )
    max_length = phrases.agg(F.max(size("phrase"))).first()[0] or 0

    start, length = col("start"), size("phrase")
    left_size = least(start, lit(context_size))
    positions = (
        tokenize_lines_with_offsets(texts.select("line_id", "source", "text"))
        .select("*", posexplode("tokens").alias("start", "token"))
        .select(
            "line_id",
            "source",
            "token",
            (col("offset") + start + 1).alias("position"),
            ngram_at("tokens", start - left_size, left_size).alias("left_context"),
            F.slice("tokens", start + 1, max_length + context_size).alias("ahead"),
        )
    )
    right_context = ngram_at("ahead", length, context_size).alias("right_context")
    return (
        skew_join(positions, phrases, ["token"])
        .filter(F.slice("ahead", 1, length) == col("phrase"))
        .select(
            "search_id", "line_id", "position", "source", "left_context", right_context
        )
    )


def shared_passages(texts: DataFrame, n: int) -> DataFrame:
    """Find the maximal runs of consecutive n-grams in a line that each occur in another source."""
    texts = texts.select("line_id", "source", "text")

    # An n-gram has multiple sources if its min and max source hash differ, which avoids collect_set.
    source_hash = xxhash64("source")
    shared_ngrams = (
        ngram_occurrences(texts, n)
        .groupBy("ngram")
        .agg(
            count("*").alias("freq"),
            (F.min(source_hash) < F.max(source_hash)).alias("shared"),
        )
        .filter("shared")
    )
    occurrences = explode_ngrams(tokenize_lines_with_offsets(texts), n)
    matches = skew_join(
        occurrences, materialize(shared_ngrams), ["ngram"], "left_semi", weight="freq"
    )

    line_window = Window.partitionBy("line_id", "offset").orderBy("start")
    first_token = substring_index("ngram", " ", 1).alias("token")
    runs = (
        matches.withColumn("run", col("start") - row_number().over(line_window))
        .groupBy("line_id", "offset", "source", "run")
        .agg(
            F.min("start").alias("start"),
            sort_array(collect_list(struct("start", first_token)))["token"].alias(
                "heads"
            ),
            max_by("ngram", "start").alias("last_ngram"),
        )
    )
    prefix_length = size("heads") - 1
    return runs.select(
        "line_id",
        (col("offset") + col("start") + 1).alias("position"),
        "source",
        (prefix_length + n).alias("n_tokens"),
        concat_ws(" ", F.slice("heads", 1, prefix_length), "last_ngram").alias(
            "passage"
        ),
    )

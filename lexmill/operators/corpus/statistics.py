"""Corpus statistics from n-gram counts: frequency spectrum, collocations, trends and keyphrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    desc,
    log,
    log2,
)

from lexmill.functions.clock import week_start
from lexmill.operators.corpus.ngrams import (
    count_ngrams,
    count_ngrams_by_tokens,
    frequent,
    ngram_occurrences,
    ngram_occurrences_up_to,
)
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize


def frequency_spectrum(texts: DataFrame, max_n: int) -> DataFrame:
    """Count n-grams per ``n`` and ``freq``, with the cumulative count and coverage at that cutoff."""
    spectrum = (
        count_ngrams(ngram_occurrences_up_to(texts, max_n), "n")
        .groupBy("n", "freq")
        .agg(count("*").alias("n_ngrams"))
    )
    # N occurrences have fewer than sqrt(2 * N) distinct frequencies, so these windows stay small.
    n_window = Window.partitionBy("n")
    cumulative_window = n_window.orderBy(desc("freq"))
    occurrences = F.sum(col("freq") * col("n_ngrams"))
    return spectrum.select(
        "*",
        F.sum("n_ngrams").over(cumulative_window).alias("kept_ngrams"),
        (occurrences.over(cumulative_window) / occurrences.over(n_window)).alias(
            "coverage"
        ),
    )


def collocations(texts: DataFrame, min_count: int) -> DataFrame:
    """Compute the pointwise mutual information of each bigram seen at least ``min_count`` times."""
    bigrams = materialize(
        count_ngrams_by_tokens(texts, ["first_token", "second_token"])
    )
    total = bigrams.agg(F.sum("freq")).first()[0] or 0
    pairs = frequent(bigrams, min_count)
    for side in ("first", "second"):
        marginals = (
            bigrams.groupBy(f"{side}_token")
            .agg(
                F.sum("freq").alias(f"{side}_freq"),
                count_if(col("freq") >= min_count).alias("n_pairs"),
            )
            .filter(col("n_pairs") > 0)
        )
        pairs = skew_join(
            pairs, materialize(marginals), [f"{side}_token"], weight="n_pairs"
        )
        pairs = pairs.drop("n_pairs")
    marginal_product = col("first_freq").cast("double") * col("second_freq")
    pmi = log2(col("freq") * float(total) / marginal_product).alias("pmi")
    return pairs.select(
        "first_token", "second_token", "freq", "first_freq", "second_freq", pmi
    )


def top_next_words(texts: DataFrame, n: int, min_count: int, k: int) -> DataFrame:
    """Return the top ``k`` next tokens per ``n - 1``-token context with ``min_count`` or more uses."""
    context_cols = [f"token_{i}" for i in range(n - 1)]
    counts = materialize(
        count_ngrams_by_tokens(texts, [*context_cols, "next_token"]).select(
            concat_ws(" ", *context_cols).alias("context"), "next_token", "freq"
        )
    )
    totals = counts.groupBy("context").agg(F.sum("freq").alias("total"))
    top_k = top_k_per_group(counts, ["context"], [desc("freq"), "next_token"], k)
    return top_k.join(totals.filter(col("total") >= min_count), "context").select(
        "context",
        "rank",
        "next_token",
        "freq",
        (col("freq") / col("total")).alias("share"),
    )


def weekly_trends(texts: DataFrame, n: int, min_count: int, k: int) -> DataFrame:
    """Return the top ``k`` n-grams per ``added_at`` week by growth in relative frequency."""
    dated_texts = texts.filter(col("added_at").isNotNull()).withColumn(
        "week", week_start("added_at")
    )
    counts = materialize(count_ngrams(ngram_occurrences(dated_texts, n), "week"))
    next_week = date_add("week", 7).alias("week")
    prev_counts = counts.select("ngram", next_week, col("freq").alias("prev_freq"))
    candidates = frequent(counts, min_count).join(
        prev_counts, ["ngram", "week"], "left"
    )

    # These precisions give a quotient with scale 25, enough to distinguish any two count ratios.
    smoothed_freq = col("freq") + 1
    smoothed_prev_freq = col("prev_freq") + 1
    ratio = smoothed_freq.cast("decimal(13,0)") / smoothed_prev_freq.cast(
        "decimal(24,0)"
    )
    top_k = top_k_per_group(
        candidates.fillna(0, ["prev_freq"]), ["week"], [ratio.desc(), "ngram"], k
    )

    volumes = counts.groupBy("week").agg(F.sum("freq").alias("volume"))
    volumes = volumes.join(
        volumes.select(next_week, col("volume").alias("prev_volume")), "week"
    )
    growth = (smoothed_freq / col("volume")) / (smoothed_prev_freq / col("prev_volume"))
    return top_k.join(volumes, "week").select(
        "week", "rank", "ngram", "freq", "prev_freq", growth.alias("growth")
    )


def keyphrases(texts: DataFrame, n: int, min_count: int, k: int) -> DataFrame:
    """Return each source's top ``k`` n-grams by TF-IDF, among those it has ``min_count`` or more of."""
    counts = materialize(count_ngrams(ngram_occurrences(texts, n), "source"))
    total_sources = counts.select("source").distinct().count()
    doc_freqs = (
        counts.groupBy("ngram")
        .agg(count("*").alias("n_sources"), F.max("freq").alias("freq"))
        .transform(frequent, min_count)
        .drop("freq")
    )
    tf_idf = F.round(col("freq") * log(total_sources / col("n_sources")), 6)
    scored = skew_join(
        frequent(counts, min_count),
        materialize(doc_freqs),
        ["ngram"],
        weight="n_sources",
    ).withColumn("score", tf_idf)
    top_k = top_k_per_group(scored, ["source"], [desc("score"), "ngram"], k)
    return top_k.select("source", "rank", "ngram", "freq", "n_sources", "score")

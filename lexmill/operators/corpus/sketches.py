"""Approximate n-gram statistics from fixed-size sketches, in one scan with no n-gram shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from lexmill.operators.corpus.ngrams import ngram_occurrences, ngram_occurrences_up_to
from lexmill.operators.skew import sketch_merge_key

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Spark tracks at most a million items, and an error of 1 / (2 * one_in) needs 4 * (2 * one_in).
MAX_ONE_IN = 125_000


def estimate_distinct(texts: DataFrame, max_n: int) -> DataFrame:
    """Return exact ``occurrences`` and a HyperLogLog ``distinct_estimate`` per ``n`` up to ``max_n``."""
    sketch = hll_sketch_agg(xxhash64("ngram"), DISTINCT_SKETCH_BITS)
    estimates = (
        ngram_occurrences_up_to(texts.select("text"), max_n)
        .groupBy("n", sketch_merge_key())
        .agg(count("*").alias("occurrences"), sketch.alias("sketch"))
        .groupBy("n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    lengths = texts.sparkSession.range(1, max_n + 1).select(
        col("id").cast("int").alias("n")
    )
    return lengths.join(estimates, "n", "left").fillna(0)


def estimate_frequent(texts: DataFrame, n: int, one_in: int) -> DataFrame:
    """Return ``(ngram, freq_estimate, total)`` for n-grams with a share of at least ``1 / one_in``.

    There are no false negatives. The Misra-Gries sketch never underestimates, and at this size it
    overestimates by at most half the threshold, so no n-gram below half the threshold is returned.
    """
    if not 1 <= one_in <= MAX_ONE_IN:
        raise ValueError(f"one_in must be from 1 to {MAX_ONE_IN}, not {one_in}")
    max_items_tracked = lit(8 * one_in)
    partial_sketches = (
        ngram_occurrences(texts.select("text"), n)
        .groupBy(sketch_merge_key())
        .agg(
            call_function(
                "approx_top_k_accumulate", col("ngram"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty corpus, with no sketches to combine, produces no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        merged.select(inline(top_k), "total")
        .toDF("ngram", "freq_estimate", "total")
        .filter(col("freq_estimate") * one_in >= col("total"))
    )

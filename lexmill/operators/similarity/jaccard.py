"""Exact Jaccard similarity join using prefix filtering (Xiao et al., 2008).

Items are ordered by ascending frequency. The overlap of two sets is bounded by the number of items
each has from their first shared item onward. Only a set's rarest items therefore generate
candidates. Frequent items, whose buckets would be very large, are used only for verification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, pmod, struct, xxhash64

from lexmill.functions.arrays import fingerprint
from lexmill.operators.pairs import generate_bucket_pairs
from lexmill.operators.similarity.copies import (
    content_fingerprint,
    expand_duplicate_pairs,
    group_duplicates,
    get_representatives,
)
from lexmill.operators.skew import skew_join, shuffle_join
from lexmill.sources.scratch import materialize

# Number of hash buckets used to break ties between equally frequent items.
N_TIE_BREAK_BUCKETS = 16

# Keeps floating-point error in a bound from excluding a pair that meets the threshold exactly.
ROUNDING_FACTOR = 1 - 1e-9


def find_jaccard_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of owners whose item sets have Jaccard similarity >= ``threshold``.

    Takes ``(owner, item)`` rows and returns ``(a, b, shared, overlap)``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    items = materialize(items.select("owner", "item").distinct())
    sets = items.groupBy("owner").agg(
        count("*").alias("size"),
        content_fingerprint(fingerprint("item")).alias("content"),
    )
    duplicate_groups = group_duplicates(materialize(sets))
    representatives = get_representatives(duplicate_groups)

    deduped = skew_join(
        items, representatives.select("owner", "size"), ["owner"], weight="size"
    )
    item_freqs = (
        deduped.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_items = materialize(
        skew_join(deduped, materialize(item_freqs), ["item"], weight="holders")
    )

    verified_pairs = _verify_candidates(
        _generate_candidates(shared_items, threshold), shared_items, threshold
    )
    self_pairs = representatives.filter(col("copies") > 1).select(
        "owner", "owner", "size", lit(1.0)
    )
    return expand_duplicate_pairs(verified_pairs.union(self_pairs), duplicate_groups)


def _generate_candidates(shared_items: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs whose prefixes share an item. Prefixes are computed from a histogram
    of each set to avoid sorting very large sets."""
    sort_cols = ["holders", "tie_class"]
    bucketed = shared_items.withColumn(
        "tie_class", pmod(xxhash64("item"), lit(N_TIE_BREAK_BUCKETS))
    )
    suffix_window = Window.partitionBy("owner").orderBy(
        *[desc(name) for name in sort_cols]
    )
    prefixes = (
        bucketed.groupBy("owner", "size", *sort_cols)
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
        .filter(col("rest") >= ROUNDING_FACTOR * threshold * col("size"))
        .drop("size")
    )
    members = skew_join(
        bucketed, materialize(prefixes), ["owner", *sort_cols], weight="count"
    ).select(
        col("item").alias("bucket"), struct("size", "owner", "rest").alias("member")
    )
    total_size = col("a.size") + col("b.size")
    return materialize(
        generate_bucket_pairs(materialize(members))
        .filter(
            least("a.rest", "b.rest")
            >= ROUNDING_FACTOR * threshold / (1 + threshold) * total_size
        )
        .select(
            col("a.owner").alias("a"),
            col("b.owner").alias("b"),
            total_size.alias("sizes"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, shared_items: DataFrame, threshold: float
) -> DataFrame:
    """Filter on exact Jaccard similarity, looking up items of the smaller set ``a`` in ``b``."""
    owner_items = shared_items.select("owner", "item")
    probes = skew_join(owner_items.toDF("a", "item"), candidates, ["a"])
    jaccard = col("shared") / (col("sizes") - col("shared"))
    return (
        shuffle_join(probes, owner_items.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .select("a", "b", "shared", jaccard.alias("overlap"))
        .filter(col("overlap") >= threshold)
    )

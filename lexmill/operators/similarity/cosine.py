"""Cosine similarity of documents as TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    sqrt,
    struct,
)

from lexmill.functions.arrays import fingerprint, select_once
from lexmill.functions.vectors import weighted_minhash_bands
from lexmill.operators.pairs import generate_bucket_pairs
from lexmill.operators.similarity.copies import (
    content_fingerprint,
    expand_duplicate_pairs,
    group_duplicates,
    get_representatives,
)
from lexmill.operators.skew import (
    repartition_for_explode,
    skew_join,
    join_pair_attributes,
)
from lexmill.sources.scratch import materialize


def compute_tfidf_weights(counts: DataFrame) -> DataFrame:
    """Compute TF-IDF weights ``(id, term, weight)`` from a materialized ``(id, term, tf)`` table.

    The weight is ``tf * ln(N / df)``. Terms in every document have zero weight and are dropped.
    """
    n_docs = counts.select("id").distinct().count()
    doc_freqs = (
        counts.groupBy("term").agg(count("*").alias("df")).filter(col("df") < n_docs)
    )
    weight = col("tf") * log(n_docs / col("df"))
    joined = skew_join(counts, materialize(doc_freqs), ["term"], weight="df")
    return joined.select("id", "term", weight.alias("weight"))


def find_cosine_pairs(
    weights: DataFrame, threshold: float, n_bands: int = 96, band_size: int = 4
) -> DataFrame:
    """Return ``(a, b, similarity)`` for document pairs with cosine similarity >= ``threshold``.

    Candidates come from LSH banding of weighted MinHash values (Moulton and Jiang, 2018) and are
    verified exactly, so a few pairs may be missed but there are no false positives. At similarity
    0.7 about half the hashes match, giving 99.8% recall with the default bands. A lower threshold
    needs a smaller ``band_size``.
    """
    vectors = materialize(
        weights.groupBy(col("id").alias("owner")).agg(
            map_from_entries(collect_list(struct("term", "weight"))).alias("weights"),
            sqrt(F.sum(col("weight") * col("weight"))).alias("norm"),
            content_fingerprint(fingerprint("term", "weight")).alias("content"),
        )
    )
    duplicate_groups = group_duplicates(vectors.select("owner", "content"))
    representatives = get_representatives(duplicate_groups)

    members = repartition_for_explode(vectors, "owner").join(
        representatives, "owner", "left_semi"
    )
    members = members.select(
        explode(weighted_minhash_bands(col("weights"), n_bands, band_size)).alias(
            "bucket"
        ),
        col("owner").alias("member"),
    )
    candidates = join_pair_attributes(
        generate_bucket_pairs(materialize(members)).distinct(),
        vectors.select("owner", struct("weights", "norm")),
    )

    products = map_zip_with(
        "a_fact.weights", "b_fact.weights", lambda _, x, y: coalesce(x * y, lit(0.0))
    )
    dot = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
    cosine = least(dot / (col("a_fact.norm") * col("b_fact.norm")), lit(1.0))
    scored_pairs = candidates.select("a", "b", select_once(similarity=cosine))
    self_pairs = representatives.filter(col("copies") > 1).select(
        "owner", "owner", lit(1.0)
    )
    return expand_duplicate_pairs(
        scored_pairs.filter(col("similarity") >= threshold).union(self_pairs),
        duplicate_groups,
    )

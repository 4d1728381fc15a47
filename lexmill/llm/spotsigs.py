"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word, the anchor, plus the chain of content words that follows it. Anchors
are frequent in prose and rare in navigation and advertisements, so the signature set captures a
document's content rather than its boilerplate. Sets are compared by Jaccard similarity. This is
bounded by the ratio of their lengths, so only sets in the same or adjacent length partitions can
reach a given threshold.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    log,
    lower,
    lpad,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lexmill.functions.arrays import fingerprint, indexes_where, bind_once
from lexmill.functions.text import extract_terms
from lexmill.llm.columns import text_or_empty
from lexmill.llm.common_words import ANCHOR_WORDS, STOP_WORDS
from lexmill.operators.graph import connected_components
from lexmill.operators.pairs import generate_bucket_pairs
from lexmill.operators.ranking import first_per_group
from lexmill.operators.skew import skew_join, join_pair_attributes, shuffle_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize

# Prevents floating-point rounding from pruning a pair that lies exactly on the threshold.
EPSILON = 1e-9


def spot_signatures(
    text: Column | str,
    chain_length: int = 4,
    anchors: Collection[str] = ANCHOR_WORDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

    Chains skip stop words and may be truncated at the end of the text. The start of the text also
    counts as an anchor, so the set is never empty, and null, empty and wordless texts share the
    same set. If no other anchor has a chain, as in a list, every word is used as an anchor.
    """
    require_positive(chain_length=chain_length)
    skip_words = sorted({*stop_words, *anchors})

    def signatures_from_words(words: Column, content_words: Column) -> Column:
        def hash_chain(pos: Column, n_stops_before: Column) -> Column:
            anchor = get(words, pos)
            chain_start = pos - n_stops_before
            has_chain = anchor.isin(sorted(anchors)) & (
                chain_start < F.size(content_words)
            )
            return when(
                has_chain,
                xxhash64(anchor, F.slice(content_words, chain_start + 1, chain_length)),
            )

        stop_positions = indexes_where(
            words, lambda pos: get(words, pos).isin(skip_words)
        )
        fallback_signatures = transform(
            words,
            lambda word, pos: xxhash64(word, F.slice(words, pos + 2, chain_length)),
        )
        signatures = bind_once(
            array_compact(transform(stop_positions, hash_chain)),
            lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(
                fallback_signatures
            ),
        )
        return array_append(
            signatures, xxhash64(F.slice(content_words, 1, chain_length))
        )

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(skip_words))
        return bind_once(
            content_words, lambda content: signatures_from_words(words, content)
        )

    return sort_array(
        array_distinct(bind_once(extract_terms(text_or_empty(text)), build_signatures))
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Encode a signature set as a single string with 16 hex digits per signature."""
    return lower(
        array_join(transform(signatures, lambda s: lpad(F.hex(s), 16, "0")), "")
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return a set's length partition. Sets over one partition apart cannot reach ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return floor(log(size) / (EPSILON - math.log(threshold)))


def _passes_length_filter(size_a: Column, size_b: Column, threshold: float) -> Column:
    return least(size_a, size_b) >= (threshold - EPSILON) * greatest(size_a, size_b)


def pruned_jaccard(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or null if their sizes rule out ``threshold``."""
    similarity = bind_once(
        F.size(array_intersect(a, b)),
        lambda n_shared: n_shared / (F.size(a) + F.size(b) - n_shared),
    )
    return when(_passes_length_filter(F.size(a), F.size(b), threshold), similarity)


def _build_pruned_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build a ``(bucket, node, size)`` index in which sets that reach the threshold share a bucket.

    Two such sets must share one of the rarest signatures of each (prefix filtering), so only those
    are indexed, under the set's own length partition and the next.
    """
    postings = signature_sets.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    partition = length_partition(col("size"), threshold)
    return materialize(
        skew_join(postings, shared_signatures, ["signature"], weight="count")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= (threshold - EPSILON) * col("size"))
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select(xxhash64("signature", "partition").alias("bucket"), "node", "size")
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidate pairs ``(a, a_size, b, b_size)`` to links ``(a, b)`` that meet the threshold."""
    sizes_compatible = _passes_length_filter(col("a_size"), col("b_size"), threshold)
    pairs = (
        pairs.filter(sizes_compatible & (col("a") != col("b")))
        .select("a", "b")
        .distinct()
    )
    similarity = pruned_jaccard(col("a_fact"), col("b_fact"), threshold)
    return materialize(
        join_pair_attributes(pairs, signature_sets)
        .filter(similarity >= threshold)
        .select("a", "b")
    )


def _with_group_id(df: DataFrame, links: DataFrame) -> DataFrame:
    groups = materialize(connected_components(links).select("node", "group_id"))
    grouped = skew_join(df, groups, ["node"], "left")
    return materialize(grouped.withColumn("group_id", coalesce("group_id", "node")))


def _find_similarity_links(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return links with the same connected components as all pairs that reach the threshold.

    Each set is first compared with one hash-selected pivot per bucket, which groups large clusters
    of near-duplicates in linear time. After that, only sets in different groups need comparing.
    """
    index = _build_pruned_index(signature_sets, threshold)
    pivot = min_by(struct("node", "size"), xxhash64("bucket", "node")).alias("pivot")
    pivots = index.groupBy("bucket").agg(pivot, count("*").alias("count"))
    with_pivot = skew_join(index, materialize(pivots), ["bucket"], weight="count")
    pivot_pairs = with_pivot.select("pivot.*", "node", "size").toDF(
        "a", "a_size", "b", "b_size"
    )
    links = _verify_pairs(pivot_pairs, signature_sets, threshold)

    members = _with_group_id(index, links).withColumn(
        "member", struct("bucket", "group_id")
    )
    pairs = generate_bucket_pairs(
        materialize(members.select("bucket", "member").distinct())
    )
    for side in ("a", "b"):
        group_nodes = members.select("member", "node", "size").toDF(
            "member", side, f"{side}_size"
        )
        pairs = pairs.withColumnRenamed(side, "member")
        pairs = shuffle_join(pairs, group_nodes, ["member"]).drop("member")
    return links.union(_verify_pairs(pairs, signature_sets, threshold))


def spotsig_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    chain_length: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size)`` per row, including duplicates.

    Documents are linked when the Jaccard similarity of their signatures is at least ``threshold``,
    and classes are the connected components; there are no false negatives. ``class_id`` is the
    class's smallest id, and is null only if all of its ids are null. Other columns are ignored, and
    empty input produces empty output.
    """
    doc_signatures = docs.select(
        col(id_col).alias("doc_id"),
        spot_signatures(text_col, chain_length).alias("signatures"),
    )
    doc_signatures = materialize(
        doc_signatures.withColumn("node", fingerprint("signatures"))
    )
    signature_sets = materialize(
        first_per_group(doc_signatures.select("node", "signatures"), ["node"], ["node"])
    )
    members = _with_group_id(
        doc_signatures.select("doc_id", "node"),
        _find_similarity_links(signature_sets, threshold),
    )
    classes = members.groupBy("group_id").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    with_class = skew_join(
        members, materialize(classes), ["group_id"], weight="class_size"
    )
    return with_class.select("doc_id", "class_id", "class_size")

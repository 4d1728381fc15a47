"""Two-pass exact deduplication with Bloom filters.

The first pass finds hashes that may be duplicated. The second shuffles only the rows with those
hashes and compares them by SHA-256; all other rows skip the shuffle. A false positive costs one
extra shuffled row and never changes the result.

Texts are duplicates if they are identical after lowercasing A to Z, with null treated as empty.
The row with the largest id in each group is kept; a null id is kept only if all ids are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
    xxhash64,
)

from lexmill.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from lexmill.llm.columns import lower_ascii, unique_column_name, text_or_empty
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize


def _normalize_text(text: str) -> Column:
    return lower_ascii(text_or_empty(text))


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document, kept or not.

    Rows with the same id and equal texts count as one document and produce one row. Texts are read
    once and hashed in full, regardless of length. Other columns are ignored, and empty input gives
    empty output.
    """
    digests = materialize(
        docs.select(
            col(doc_id).alias("doc_id"),
            sha2(_normalize_text(text), 256).alias("text_sha256"),
        )
    )
    short_hash = xxhash64("text_sha256")
    is_candidate = build_duplicate_filter(digests.select(short_hash), max_filter_bytes)(
        short_hash
    )
    unique_docs = digests.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    candidates = materialize(digests.filter(is_candidate).distinct())
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    resolved_candidates = skew_join(
        candidates, materialize(groups), ["text_sha256"], weight="group_size"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(resolved_candidates).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one full row per distinct text, even with duplicate rows or tied ids.

    Each task shuffles only its top-ranked row per group, so large groups do not cause skew.
    """
    short_hash = xxhash64(_normalize_text(text))
    is_candidate = build_duplicate_filter(docs.select(short_hash), max_filter_bytes)(
        short_hash
    )
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy(digest_col).orderBy(
        desc_nulls_last(doc_id), xxhash64(text)
    )
    deduplicated = (
        docs.filter(is_candidate)
        .withColumn(digest_col, sha2(_normalize_text(text), 256))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
    )
    return docs.filter(~is_candidate).union(deduplicated.drop(digest_col, rank_col))

"""Near-duplicate detection using SimHash (Charikar, 2002) and a trie join on Hamming distance.

Text is split on ASCII whitespace and A to Z are lowercased. Every shingle of ``shingle_length``
words, including repeats, is joined with spaces and hashed with XXH64; a shorter text forms a single
shingle. A fingerprint bit is 1 if it is set in more than half of the hashes. Null, empty and blank
texts have fingerprint 0, which is matched like any other.

Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and groups are
the connected components of those links. Fingerprints are deduplicated before the join.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lexmill.llm.batches import convert_column, token_blocks
from lexmill.llm.bloom import build_membership_filter
from lexmill.llm.columns import document_key, unique_column_name, text_or_empty
from lexmill.llm.hamming_trie import BITS, hamming_links
from lexmill.operators.graph import connected_components
from lexmill.operators.skew import skew_join, shuffle_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize

HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_length: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for words in token_blocks(text.lower(), bytes.split, shingle_length):
        shifted = [words[start:] for start in range(min(shingle_length, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash(text: Column | str, shingle_length: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a ``bigint``."""
    require_positive(shingle_length=shingle_length)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_length) for t in texts.to_pylist()],
            pa.int64(),
        )

    return convert_column(
        text_or_empty(text).cast("binary"), lambda: fingerprint_batch, "bigint"
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_length: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(doc, fingerprint, leader, group_size)``; the last two are null for singletons."""
    fingerprinted = materialize(
        docs.select(
            document_key(id_col, text_col).alias("doc"),
            simhash(text_col, shingle_length).alias("fingerprint"),
        )
    )
    unique_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), count("*").alias("n_rows")
        )
    )
    components = connected_components(hamming_links(unique_fingerprints, max_distance))
    group_ids = components.select(col("node").alias("fingerprint"), "group_id")
    duplicates = materialize(
        unique_fingerprints.join(group_ids, "fingerprint", "left")
        .filter(col("group_id").isNotNull() | (col("n_rows") > 1))
        .withColumn("group_id", coalesce("group_id", "fingerprint"))
    )
    groups = duplicates.groupBy("group_id").agg(
        F.min("doc").alias("leader"), F.sum("n_rows").alias("group_size")
    )
    with_leader = skew_join(
        duplicates, materialize(groups), ["group_id"], weight="group_size"
    )
    group_lookup = materialize(
        with_leader.select("fingerprint", "leader", "group_size", "n_rows")
    )
    return skew_join(
        fingerprinted, group_lookup, ["fingerprint"], "left", weight="n_rows"
    ).drop("n_rows")


def simhash_groups(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` per row, including duplicates.

    The fingerprint is 16 hex digits. ``component_id`` is the group's smallest id, and is null only
    if all of its ids are null. Other columns are ignored, and empty input produces empty output.
    """
    return _group_by_fingerprint(
        docs, shingle_length, max_distance, id_col, text_col
    ).select(
        col("doc.id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        coalesce("leader", "doc")["id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. Rows that a Bloom filter identifies as singletons skip the
    shuffle.
    """
    grouped = _group_by_fingerprint(
        docs, shingle_length, max_distance, id_col, text_col
    )
    members = materialize(
        grouped.filter(col("leader").isNotNull()).select("doc", "leader")
    )
    doc_key = document_key(id_col, text_col)
    is_candidate = build_membership_filter(members.select(xxhash64("doc")))(
        xxhash64(doc_key)
    )

    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "copy")
    candidates = (
        docs.filter(is_candidate)
        .withColumn(key_col, doc_key)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
    )
    duplicate_keys = members.filter(col("doc") != col("leader")).select(
        col("doc").alias(key_col)
    )
    deduplicated = shuffle_join(
        candidates, duplicate_keys.distinct(), [key_col], "left_anti"
    )
    return docs.filter(~is_candidate).union(deduplicated.drop(key_col, row_number_col))

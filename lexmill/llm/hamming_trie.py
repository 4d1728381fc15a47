"""Similarity self-join of 64-bit fingerprints by Hamming distance, using binary tries.

The trie is traversed in node pairs. Each pair tracks the Hamming distance between its two prefixes
and is pruned as soon as that exceeds the distance budget.

For any two matching fingerprints, one of the 32-bit halves holds at most half of the differing
bits. The join therefore uses two tries, one with the halves swapped, and each allows only half the
budget in its upper half (Mihov and Schulz, 2004). This misses no matches and prunes early, where
the trie is dense.

Spark expands node pairs from the root until each covers few enough fingerprints for a single task,
which finishes the traversal. Dense regions of a trie are thus expanded deeper than sparse ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from lexmill.operators.skew import repartition_for_explode, skew_join
from lexmill.sources.scratch import materialize

BITS = 64
HALF = BITS // 2
LEVELS_PER_PASS = 4
FINGERPRINTS_PER_WALK = 100_000
PAIRS_PER_STEP = 50_000

# Key columns of a node pair: its trie, the smaller of its two prefixes, and the XOR of the prefixes.
NODE_PAIR = ["swapped", "path", "flips"]


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HALF else max_distance


def _expand_child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Expand ``pairs`` (one column per pair) by one level. A node is a range of the sorted keys."""
    a_start, a_end, b_start, b_end, distance = pairs
    shift = np.uint64(BITS - 1 - depth)
    a_split, b_split = (
        np.searchsorted(keys, (keys[start] >> shift | np.uint64(1)) << shift)
        for start in (a_start, b_start)
    )
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distance],
            [a_split, a_end, b_split, b_end, distance],
            [a_start, a_split, b_split, b_end, distance + 1],
            [a_split, a_end, b_start, b_split, distance + 1],
        ]
    )
    a_start, a_end, b_start, b_end, distance = children
    is_nonempty = (a_start < a_end) & (b_start < b_end)
    is_ordered = a_start <= b_start
    return children[:, is_nonempty & is_ordered & (distance <= budget)]


def _find_close_leaves(
    keys: np.ndarray, initial_pair: list[int], depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse depth-first in bounded batches, yielding indexes of keys within ``max_distance``."""
    stack = [(depth, np.array(initial_pair)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        # Nodes with a single key never branch again, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[a] ^ keys[b]) <= max_distance
        yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                keys,
                pairs[:, ~is_leaf_pair],
                depth,
                _distance_budget(depth + 1, max_distance),
            )
            for start in range(0, children.shape[1], PAIRS_PER_STEP):
                stack.append(
                    (depth + 1, children[:, start : start + PAIRS_PER_STEP].copy())
                )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _traverse_subtrees(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    def traverse_pair(table: pa.Table) -> pa.Table:
        keys = np.sort(table["key"].to_numpy().view(np.uint64))
        prefixes = keys >> np.uint64(BITS - depth)
        n_keys = len(keys)
        distance = (table["flips"][0].as_py() % 2**BITS).bit_count()
        split = int(np.searchsorted(prefixes, prefixes[0], "right"))
        roots = np.arange(n_keys)
        if distance == 0 or split < n_keys:
            initial_pair = [0, split, split if distance else 0, n_keys, distance]
            for a, b in _find_close_leaves(keys, initial_pair, depth, max_distance):
                _union_roots(roots, a, b)
        if table["swapped"][0].as_py():
            keys = keys << np.uint64(HALF) | keys >> np.uint64(HALF)
        fingerprints = keys.view(np.int64)
        component_min = fingerprints.copy()
        np.minimum.at(component_min, roots, fingerprints)
        has_edge = component_min[roots] != fingerprints
        return pa.table(
            {"a": component_min[roots][has_edge], "b": fingerprints[has_edge]}
        )

    by_pair = repartition_for_explode(
        members.select(*NODE_PAIR, "key"), *NODE_PAIR
    ).groupBy(*NODE_PAIR)
    return by_pair.applyInArrow(traverse_pair, "a bigint, b bigint")


def _descend_to_depth(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each key into its descendant node pairs at ``depth`` that are within budget."""
    budget = _distance_budget(depth, max_distance)
    flip_masks = [
        mask for mask in range(1 << LEVELS_PER_PASS) if mask.bit_count() <= budget
    ]
    flips = shiftleft("flips", LEVELS_PER_PASS).bitwiseOR(col("step"))
    key_prefix = shiftrightunsigned("key", BITS - depth)
    return (
        members.select(
            "swapped", "key", "flips", explode(lit(flip_masks)).alias("step")
        )
        .select("swapped", "key", flips.alias("flips"))
        .filter(bit_count("flips") <= budget)
        .withColumn("path", least(key_prefix, key_prefix.bitwiseXOR(col("flips"))))
    )


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs in ``max_distance``.

    The ``fingerprint`` column must be unique. Each subtree traversal emits at most one edge per
    fingerprint, regardless of how many matching pairs it finds.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, HALF).bitwiseOR(
        shiftrightunsigned(fingerprint, HALF)
    )
    members = fingerprints.select(
        F.stack(lit(2), lit(False), fingerprint, lit(True), swapped).alias(
            "swapped", "key"
        ),
        lit(0).cast("bigint").alias("flips"),
    )
    edge_dfs = []
    for depth in range(LEVELS_PER_PASS, BITS + 1, LEVELS_PER_PASS):
        members = _descend_to_depth(members, depth, max_distance)
        key_prefix = shiftrightunsigned("key", BITS - depth)
        both_exist = F.min(key_prefix).bitwiseXOR(F.max(key_prefix)) == col("flips")
        oversized_pairs = materialize(
            members.groupBy(*NODE_PAIR)
            .agg(count("*").alias("size"), both_exist.alias("both_exist"))
            .filter(col("size") > FINGERPRINTS_PER_WALK)
        )
        if oversized_pairs.isEmpty():
            edge_dfs.append(_traverse_subtrees(members, depth, max_distance))
            break
        flagged = materialize(
            skew_join(members, oversized_pairs, NODE_PAIR, "left", weight="size")
        )
        edge_dfs.append(
            _traverse_subtrees(
                flagged.filter(col("size").isNull()), depth, max_distance
            )
        )
        members = flagged.filter("both_exist")
    return reduce(DataFrame.union, edge_dfs)

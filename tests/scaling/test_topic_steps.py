"""Tests for per-task topic model statistics over cases of widely varying length."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lexmill.operators.learning.topic_steps import (
    compute_sufficient_stats,
    compute_topic_weights,
)

FEATURES = np.arange(0, 9000, 3)
TOPICS = compute_topic_weights(
    np.random.default_rng(0).gamma(0.2, 20, (len(FEATURES), 3, 12))
)


def make_case_batch(sizes):
    rng = np.random.default_rng(1)
    features = [np.sort(rng.choice(FEATURES, size, replace=False)) for size in sizes]
    counts = [rng.integers(1, 4, size) for size in sizes]
    return pa.record_batch({"features": features, "counts": counts})


def concat_block_sums(batches):
    blocks = compute_sufficient_stats(iter(batches), FEATURES, TOPICS)
    return np.concatenate([np.frombuffer(block["sums"][0].as_py()) for block in blocks])


def test_peak_memory_is_bounded_for_long_cases():
    cases = make_case_batch([2500] * 64)
    tracemalloc.start()
    sums = concat_block_sums([cases])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sums[3:].sum() == pytest.approx(
        3 * cases["counts"].flatten().to_numpy().sum()
    )
    assert peak_bytes < 40e6


def test_sufficient_stats_are_independent_of_batching():
    cases = make_case_batch([1, 700, 3, 40, 2, 150])
    unbatched_sums = concat_block_sums([cases.slice(i, 1) for i in range(len(cases))])
    np.testing.assert_allclose(
        concat_block_sums([cases]), unbatched_sums, rtol=1e-3, atol=1e-4
    )

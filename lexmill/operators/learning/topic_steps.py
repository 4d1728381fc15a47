"""Executor-side steps of variational Bayes for LDA (Blei, Ng and Jordan, 2003).

``topics`` is an array indexed by feature, restart and topic. Several random restarts are trained
together so that they share each pass over the cases.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERM_BATCH_SIZE = 16_384
FEATURES_PER_BLOCK = 8192
CONVERGENCE_TOLERANCE = 2e-3
MIN_PROBABILITY = 1e-30


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    shifted = values + 2
    return (shifted - 0.5 + 1 / (24 * shifted - 12)) * np.exp(
        -1 / values - 1 / (values + 1)
    )


def compute_topic_weights(counts: np.ndarray) -> np.ndarray:
    """Compute each topic's feature weights from its expected counts."""
    smoothed = counts + 1 / counts.shape[-1]
    return (_exp_digamma(smoothed) / _exp_digamma(smoothed.sum(axis=0))).astype(
        np.float32
    )


def _normalize_term_counts(
    weights: np.ndarray, counts: np.ndarray, doc_topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each term count by the term's total weight under its case's current topic mixture."""
    normalizers = (doc_topic_weights[:, :, None] @ weights)[:, :, 0]
    return counts[:, None] / (
        normalizers + doc_topic_weights.shape[-1] * MIN_PROBABILITY
    )


def _infer_doc_topic_counts(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer per-case topic counts from ``weights`` indexed by case, restart, topic and term.

    Each case stops being updated once it has converged.
    """
    prior = 1 / weights.shape[2]
    doc_topic_counts = np.ones(weights.shape[:3], np.float32)
    active_idx = np.arange(len(weights))
    unconverged = np.ones(len(active_idx), bool)
    while len(active_idx):
        current = doc_topic_counts[active_idx]
        doc_topic_weights = _exp_digamma(current)
        normalized_counts = _normalize_term_counts(weights, counts, doc_topic_weights)
        updated = (
            prior + doc_topic_weights * (weights @ normalized_counts[..., None])[..., 0]
        )
        updated += MIN_PROBABILITY * normalized_counts.sum(axis=-1, keepdims=True)
        relative_change = np.abs(updated - current) / updated.sum(
            axis=-1, keepdims=True
        )
        doc_topic_counts[active_idx[unconverged]] = updated[unconverged]
        unconverged &= relative_change.max(axis=(1, 2)) > CONVERGENCE_TOLERANCE
        # Copying the weights costs as much as an iteration, so remove converged cases in bulk.
        if unconverged.mean() < 0.75:
            weights = weights[unconverged]
            counts = counts[unconverged]
            active_idx = active_idx[unconverged]
            unconverged = unconverged[unconverged]
    return doc_topic_counts


def _group_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield mini-batches of cases with similar numbers of terms, to minimize padding."""
    lengths = batch["features"].value_lengths().to_numpy()
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        end = start + max(1, TERM_BATCH_SIZE // int(lengths[order[start]]))
        yield batch.take(order[start:end])
        start = end


def _run_e_step(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, topics: np.ndarray
):
    """Run the E-step on mini-batches of cases.

    Yields the cases, their feature indices, expected counts, topic proportions and log-likelihood.
    """
    feature_to_index = np.zeros(features[-1] + 1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    for batch in batches:
        for cases in _group_by_length(batch):
            lengths = cases["features"].value_lengths().to_numpy()
            mask = np.arange(lengths.max()) < lengths[:, None]
            feature_idx = np.zeros(mask.shape, np.int32)
            counts = np.zeros(mask.shape, np.float32)
            feature_idx[mask] = feature_to_index[cases["features"].flatten().to_numpy()]
            counts[mask] = cases["counts"].flatten().to_numpy()
            expected_counts = topics.take(feature_idx, axis=0)
            weights = expected_counts.transpose(0, 2, 3, 1).copy()
            doc_topic_counts = _infer_doc_topic_counts(weights, counts)
            proportions = doc_topic_counts / doc_topic_counts.sum(
                axis=-1, keepdims=True, dtype=np.float64
            )
            term_probs = (proportions.astype(np.float32)[:, :, None] @ weights)[
                :, :, 0
            ] + MIN_PROBABILITY
            log_likelihood = (counts[:, None] * np.log(term_probs)).sum(
                axis=(0, 2), dtype=np.float64
            )
            doc_topic_weights = _exp_digamma(doc_topic_counts)
            expected_counts *= doc_topic_weights[:, None]
            expected_counts += MIN_PROBABILITY
            expected_counts *= _normalize_term_counts(
                weights, counts, doc_topic_weights
            ).transpose(0, 2, 1)[..., None]
            yield cases, feature_idx[mask], expected_counts[
                mask
            ], proportions, log_likelihood


def compute_sufficient_stats(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, topics: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts in feature blocks, with log-likelihoods as block -1."""
    totals = np.zeros(topics.shape)
    log_likelihoods = np.zeros(topics.shape[1])
    for _, feature_idx, expected_counts, _, log_likelihood in _run_e_step(
        batches, features, topics
    ):
        flat_idx = feature_idx[:, None].astype(np.int64) * totals[0].size + np.arange(
            totals[0].size
        )
        np.add.at(
            totals.reshape(-1),
            flat_idx.ravel(),
            expected_counts.astype(np.float64).ravel(),
        )
        log_likelihoods += log_likelihood
    split_points = range(FEATURES_PER_BLOCK, len(totals), FEATURES_PER_BLOCK)
    for block_id, block in enumerate(
        [log_likelihoods, *np.split(totals, split_points)], -1
    ):
        yield pa.record_batch({"block": [block_id], "sums": [block.tobytes()]})


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial results for one block across all partitions."""
    total = 0.0
    for batch in batches:
        total = total + sum(
            np.frombuffer(partial_sums.as_buffer()) for partial_sums in batch["sums"]
        )
    yield pa.record_batch({"block": batch["block"][:1], "sums": [total.tobytes()]})


def infer_topic_distributions(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, topics: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each case's ``id`` and topic proportions (``shares``) for the first restart."""
    for cases, _, _, proportions, _ in _run_e_step(batches, features, topics):
        yield pa.record_batch({"id": cases["id"], "shares": list(proportions[:, 0])})

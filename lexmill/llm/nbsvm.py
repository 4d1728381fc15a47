"""A support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each example is an array of distinct feature indices. Each binary indicator is scaled by the
feature's log-count ratio between the classes, and the vector is L2-normalized so that text length
does not determine the predicted class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_FEATURES = 1 << 20
SMOOTHING = 1.0
TOLERANCE = 0.05
CALIBRATION_FOLDS = 3
LEAST_SLOPE = 0.01


@dataclass(frozen=True)
class Model:
    """Per-feature log-count ratios and weights, plus sigmoid calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _scale_features(features, self.ratios))
            + self.bias
        )

    def probabilities(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return _sigmoid(
            self.slope * np.array([*map(self.margin, examples)]) + self.shift
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def log_count_ratios(
    examples: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positives versus negatives.

    Unseen features get 0.
    """
    counts = np.zeros((2, N_FEATURES), np.int32)
    for features, label in zip(examples, is_positive):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    ratios = np.zeros(N_FEATURES, np.float32)
    smoothed = counts[:, seen] + SMOOTHING
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_hinge(
    examples: Sequence[np.ndarray],
    is_positive: np.ndarray,
    cost: float,
    tolerance: float = TOLERANCE,
) -> Model:
    """Minimize half the squared L2 norm of the weights plus ``cost`` times the total hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008), with the bias as a constant feature.
    Examples whose dual variable stays at a bound are dropped from the active set until the rest
    converge (shrinking). Stops when a full pass finds no projected gradient above ``tolerance``.
    """
    ratios = log_count_ratios(examples, is_positive)
    vectors = [_scale_features(features, ratios) for features in examples]
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    all_indices = list(range(len(examples)))
    rng = np.random.default_rng(0)
    active = all_indices
    while True:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, vector, dual = examples[i], vectors[i], duals[i]
            gradient = signs[i] * (float(weights[features] @ vector) + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            duals[i] = min(
                max(dual - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            step = (duals[i] - dual) * signs[i]
            weights[features] += step * vector
            bias += step
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
        if max_gradient <= tolerance and active is all_indices:
            return Model(ratios, weights, bias)
        active = all_indices if max_gradient <= tolerance else next_active


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling parameters. Steps use a curvature bound, so they cannot overshoot."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    step_matrix = 4 * np.linalg.pinv(inputs, 1e-6)
    coefficients = np.zeros(2)
    while (
        np.abs(step := step_matrix @ (targets - _sigmoid(inputs @ coefficients))).max()
        > 1e-5
    ):
        coefficients += step
    if coefficients[0] < LEAST_SLOPE:
        return LEAST_SLOPE, float(np.log((n_positive + 1) / (n_negative + 1)))
    return float(coefficients[0]), float(coefficients[1])


def fit(examples: Sequence[np.ndarray], is_positive: np.ndarray, cost: float) -> Model:
    """Fit on all examples and calibrate probabilities on out-of-fold margins.

    If either class is missing, the model always predicts the smoothed positive rate.
    """
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(N_FEATURES, np.float32)
        odds = (is_positive.sum() + 1) / ((~is_positive).sum() + 1)
        return Model(zeros, zeros, 0.0, shift=float(np.log(odds)))
    folds = np.empty(len(examples), int)
    margins = np.empty(len(examples))
    folds[np.argsort(is_positive, kind="stable")] = (
        np.arange(len(examples)) % CALIBRATION_FOLDS
    )
    for fold in range(CALIBRATION_FOLDS):
        train_indices, holdout_indices = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = fit_hinge(
            [examples[i] for i in train_indices], is_positive[train_indices], cost
        )
        margins[holdout_indices] = [model.margin(examples[i]) for i in holdout_indices]
    model = fit_hinge(examples, is_positive, cost)
    return Model(
        model.ratios, model.weights, model.bias, *_fit_sigmoid(margins, is_positive)
    )

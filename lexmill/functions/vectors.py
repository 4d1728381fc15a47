"""NumPy kernels for similarity search, applied to Arrow batches."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import map_keys, map_values, pandas_udf, transform, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_BATCH_SIZE = 4096


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sample_features(
    features: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample one feature per seed in proportion to its weight, using minimum exponential keys.

    The random draws depend only on the feature and seed, so similar vectors get similar samples.
    """
    min_keys = np.full(len(seeds), np.inf)
    samples = np.zeros(len(seeds), dtype=np.uint64)
    for start in range(0, len(features), FEATURE_BATCH_SIZE):
        batch = slice(start, start + FEATURE_BATCH_SIZE)
        bits = (seeds[:, None] * features[batch]) >> np.uint64(41)
        keys = -np.log((bits.astype(np.float32) + 0.5) / 2**23) / weights[batch]
        batch_min = keys.min(axis=1)
        samples = np.where(
            batch_min < min_keys, features[batch][keys.argmin(axis=1)], samples
        )
        min_keys = np.minimum(batch_min, min_keys)
    return samples


def weighted_minhash_bands(weights: Column, n_bands: int, band_size: int) -> Column:
    """Compute one hash per LSH band, each from ``band_size`` map keys sampled by squared weight."""
    seeds = _splitmix64(
        np.arange(1, n_bands * band_size + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def compute_signature(features: np.ndarray, values: np.ndarray) -> np.ndarray:
        samples = _sample_features(features.astype(np.uint64), values**2, seeds)
        return (
            _splitmix64(samples + seeds)
            .reshape(n_bands, band_size)
            .sum(axis=1)
            .astype(np.int64)
        )

    @pandas_udf("array<bigint>")
    def band_hashes(features: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(list(map(compute_signature, features, values)), dtype=object)

    feature_hashes = transform(map_keys(weights), lambda key: xxhash64(key))
    return band_hashes(feature_hashes, map_values(weights))

"""Repartition phrase occurrences by key into partitions that fit in memory.

Most phrases are rare, so map-side aggregation barely reduces the shuffle and causes heavy spill.
Occurrences are therefore shuffled unaggregated, with the partition count scaled to the input size.
The few hot keys that would overload a task are split off to be pre-aggregated map-side.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lexmill.sources.scratch import materialize, release

TEXT_BYTES_PER_TASK = 8 * 1024**2


def partition_occurrences(
    texts: DataFrame,
    size_bytes: Column,
    extract_occurrences: Callable[[DataFrame], DataFrame],
    key: Column,
    growth: int = 1,
) -> tuple[DataFrame, DataFrame | None]:
    """Return non-hot-key occurrences partitioned by ``key``, and hot-key occurrences (or None).

    ``size_bytes`` is the size of each text, and ``growth`` is roughly how many n-grams a task
    generates per occurrence. Hot keys are detected from a sample, which only affects which of the
    two DataFrames an occurrence ends up in.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    input_splits = (texts.agg(F.sum(size_bytes)).first()[0] or 0) / TEXT_BYTES_PER_TASK
    num_partitions = max(math.ceil(input_splits * growth), parallelism)
    hot_keys = []
    if input_splits > 1:
        sample = extract_occurrences(texts.sample(0.25 / input_splits, seed=0))
        keys = materialize(sample.select(key.alias("key")))
        hot_key_counts = (
            keys.groupBy("key")
            .count()
            .filter(col("count") > 2 * keys.count() / num_partitions)
        )
        hot_keys = [row.key for row in hot_key_counts.collect()]
        release(keys)
        texts = texts.repartition(max(math.ceil(input_splits), parallelism))
    occurrences = extract_occurrences(texts)
    if not hot_keys:
        return occurrences.repartition(num_partitions, key), None
    is_hot_key = key.isin(hot_keys)
    return occurrences.filter(~is_hot_key).repartition(
        num_partitions, key
    ), occurrences.filter(is_hot_key)

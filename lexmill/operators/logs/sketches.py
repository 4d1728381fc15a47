"""Approximate percentiles and distinct counts using sketches that stay small for any group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    to_date,
    xxhash64,
)

from lexmill.functions.clock import week_start
from lexmill.operators.skew import sketch_merge_key

# A KLL sketch of this width has a rank error of about 0.1% and returns only observed values.
QUANTILE_SKETCH_WIDTH = 2048

# 2**13 registers give a standard error of 1.2%; estimates are nearly exact at low cardinality.
HLL_LG_CONFIG_K = 13


def estimate_percentiles(
    requests: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute each group's exact ``n_lines`` and approximate percentiles, such as ``p50_bytes``."""
    sketch = kll_sketch_agg_bigint("bytes", QUANTILE_SKETCH_WIDTH)
    ranks = array(*[lit(percent / 100) for percent in percents])
    quantiles = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    group_quantiles = (
        requests.groupBy(*keys, sketch_merge_key())
        .agg(count("*").alias("n_lines"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("n_lines").alias("n_lines"), quantiles.alias("sizes"))
    )
    percentile_columns = [
        get("sizes", i).alias(f"p{percent}_bytes") for i, percent in enumerate(percents)
    ]
    return group_quantiles.select(*keys, "n_lines", *percentile_columns)


def build_daily_resource_sketches(requests: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and a HyperLogLog sketch of ``resources`` per URL and arrival date."""
    # Hash the endpoint first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("endpoint"), HLL_LG_CONFIG_K)
    return requests.groupBy("base_url", to_date("received_at").alias("day")).agg(
        count("*").alias("n_lines"), sketch.alias("resources")
    )


def estimate_weekly_resources(daily_sketches: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and a ``distinct_estimate`` of resources per URL and week."""
    return daily_sketches.groupBy("base_url", week_start("day").alias("week")).agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("resources")).alias("distinct_estimate"),
    )

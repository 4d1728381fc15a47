"""Payload size and traffic distributions: percentiles, histograms and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from lexmill.functions.moments import exact_sum
from lexmill.functions.sizes import size_bucket
from lexmill.operators.logs.requests import endpoint_path
from lexmill.operators.ranking import add_running_totals, top_k_per_group


def volume_aggregates() -> list[Column]:
    """Return the ``n_lines`` and ``total_bytes`` aggregate expressions for requests."""
    return [count("*").alias("n_lines"), exact_sum(col("bytes")).alias("total_bytes")]


def compute_percentiles(requests: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute exact nearest-rank size percentiles per URL, as columns such as ``p50_bytes``.

    Requests are pre-aggregated by size, and the sort is distributed even within a single URL.
    """
    size_counts = requests.groupBy("base_url", "bytes").count()
    cumulative_counts = add_running_totals(
        size_counts, ["base_url"], ["bytes"], {"place": col("count")}
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("place") * 100 >= col("place_of_group") * percent
        return F.min(when(reaches_rank, col("bytes"))).alias(f"p{percent}_bytes")

    return cumulative_counts.groupBy("base_url").agg(
        F.max("place").alias("n_lines"), *[percentile(percent) for percent in percents]
    )


def compute_histogram(requests: DataFrame) -> DataFrame:
    """Compute a payload size histogram per URL, using at most 64 power-of-two buckets."""
    bucket = size_bucket(col("bytes")).alias("bucket_from")
    url_window = Window.partitionBy("base_url")
    share = F.sum("n_lines").over(url_window.orderBy("bucket_from")) / F.sum(
        "n_lines"
    ).over(url_window)
    return (
        requests.groupBy("base_url", bucket)
        .agg(*volume_aggregates())
        .withColumn("cumulative_share", share)
    )


def get_top_endpoints(requests: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` endpoints per URL by total bytes, each with its largest request."""
    # Bitwise NOT reverses the id order, so max() breaks ties by the smallest line id.
    largest_request = F.max(
        struct("bytes", bitwise_not("line_id").alias("not_id"))
    ).alias("largest")
    endpoints = requests.groupBy("base_url", endpoint_path()).agg(
        *volume_aggregates(), largest_request
    )
    return top_k_per_group(
        endpoints, ["base_url"], [desc("total_bytes"), "endpoint"], k
    ).select(
        "base_url",
        "rank",
        "endpoint",
        "n_lines",
        "total_bytes",
        col("largest.bytes").alias("max_bytes"),
        bitwise_not("largest.not_id").alias("max_line_id"),
    )


def compute_traffic_share(requests: DataFrame) -> DataFrame:
    """Rank all URLs by total bytes, with the running total and cumulative share of traffic."""
    ranked = add_running_totals(
        requests.groupBy("base_url").agg(*volume_aggregates()),
        group_by=[],
        order_by=[desc("total_bytes"), "base_url"],
        amounts={"rank": lit(1), "running_bytes": col("total_bytes")},
    )
    share = try_divide(col("running_bytes").cast("double"), "running_bytes_of_group")
    return ranked.select(
        "base_url",
        "rank",
        "n_lines",
        "total_bytes",
        "running_bytes",
        share.alias("running_share"),
    )

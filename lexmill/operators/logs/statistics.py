"""Exact request payload statistics by URL, rollup level, period and rolling window.

Each operator reduces requests to moments in a single map-side aggregation, so a hot URL does not
cause skew. Subsequent steps operate on one row per group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    concat_ws,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
)

from lexmill.functions.arrays import select_once
from lexmill.functions.moments import (
    MOMENT_COLUMNS,
    is_outlier,
    mean_and_variance,
    merge_moments,
    moment_aggregates,
    truncated_mean,
    truncated_variance,
)
from lexmill.functions.sizes import format_bytes
from lexmill.operators.logs.requests import endpoint_path, logged_day
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize

REPORT_COLUMNS = ("min_bytes", "max_bytes", "mean_bytes", "variance")


def compute_moments(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the mergeable moments of ``bytes`` per group."""
    return requests.groupBy(*keys).agg(*moment_aggregates(col("bytes")))


def moments_to_statistics(moments: DataFrame) -> DataFrame:
    """Convert moments to count, sum, min, max, mean and variance."""
    keys = [name for name in moments.columns if name not in MOMENT_COLUMNS]
    return moments.select(
        *keys, "n_lines", "total_bytes", "min_bytes", "max_bytes", *mean_and_variance()
    )


def compute_statistics(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count, sum, min, max, mean and variance of ``bytes`` per group."""
    return moments_to_statistics(compute_moments(requests, *keys))


def build_url_report(requests: DataFrame) -> DataFrame:
    """Return per-URL statistics with a formatted ``report_line``, such as ``(url,1B,3B,1B,1B)``."""
    formatted_stats = concat_ws(
        ",", "base_url", *[format_bytes(col(name)) for name in REPORT_COLUMNS]
    )
    report_line = concat(lit("("), formatted_stats, lit(")")).alias("report_line")
    return compute_statistics(requests, "base_url").select(
        "base_url", *REPORT_COLUMNS, report_line
    )


def rollup(requests: DataFrame) -> DataFrame:
    """Compute statistics at ``level`` 0 (grand total), 1 (URL), 2 (endpoint) and 3 (method).

    Pre-aggregates at the finest grain so that requests are not duplicated for each level.
    """
    keys = ["base_url", "endpoint", "method"]
    level = (len(keys) - bit_count(grouping_id())).alias("level")
    base_moments = compute_moments(requests, "base_url", endpoint_path(), "method")
    rolled_up = base_moments.rollup(*keys).agg(level, *merge_moments())
    return moments_to_statistics(rolled_up.select("level", *keys, *MOMENT_COLUMNS))


def compare_periods(requests: DataFrame, cutoff_date: date) -> DataFrame:
    """Compare statistics before and on or after ``cutoff_date`` for URLs seen in both periods."""
    dated_requests = requests.filter(col("logged_at").isNotNull())
    period = when(logged_day() < cutoff_date, "old").otherwise("new").alias("period")
    metrics = {
        "lines": "n_lines",
        "max": "max_bytes",
        "mean": "mean_bytes",
        "variance": "variance",
    }
    pivot_columns = [
        F.max(when(col("period") == period_name, col(column))).alias(
            f"{period_name}_{name}"
        )
        for name, column in metrics.items()
        for period_name in ("old", "new")
    ]
    return (
        compute_statistics(dated_requests, "base_url", period)
        .groupBy("base_url")
        .agg(*pivot_columns)
        .dropna(subset=["old_lines", "new_lines"])
        .withColumn("mean_ratio", try_divide("new_mean", "old_mean"))
    )


def compute_rolling_statistics(requests: DataFrame, days: int) -> DataFrame:
    """Compute per-URL statistics over a ``days``-day window ending on each day with requests."""
    require_positive(days=days)
    daily_moments = compute_moments(
        requests.filter(col("logged_at").isNotNull()), "base_url", logged_day()
    )
    window = (
        Window.partitionBy("base_url")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return moments_to_statistics(
        daily_moments.select("base_url", "day", *merge_moments(window))
    ).drop("total_bytes")


def find_outliers(requests: DataFrame, sigmas: int) -> DataFrame:
    """Return requests whose size is over ``sigmas`` standard deviations from their URL's mean."""
    require_positive(sigmas=sigmas)

    def exceeds_threshold(column: str) -> Column:
        return is_outlier(col(column), col("mean_bytes"), col("variance"), sigmas)

    # A URL has outliers only if its min or max is one, so most URLs are pruned before the join.
    stat_columns = select_once(
        mean_bytes=truncated_mean(), variance=truncated_variance()
    )
    url_stats = compute_moments(requests, "base_url").select("*", stat_columns)
    outlier_urls = url_stats.filter(
        exceeds_threshold("min_bytes") | exceeds_threshold("max_bytes")
    )
    outlier_urls = materialize(
        outlier_urls.select("base_url", "n_lines", "mean_bytes", "variance")
    )
    return (
        skew_join(requests, outlier_urls, ["base_url"], weight="n_lines")
        .filter(exceeds_threshold("bytes"))
        .select("line_id", "base_url", "endpoint", "bytes", "mean_bytes", "variance")
    )

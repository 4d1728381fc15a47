"""Sessionization of requests into per-URL activity periods, split by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from lexmill.functions.clock import epoch_seconds
from lexmill.functions.moments import WIDE_DECIMAL


def _aggregate_periods(periods: DataFrame, key: Column | str) -> DataFrame:
    return periods.groupBy("base_url", key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def aggregate_bursts(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each URL's requests into bursts, one per tumbling window of length ``gap``.

    Requests in the same window cannot be more than ``gap`` apart, so a plain map-side aggregation
    is enough. It reduces even the busiest URL to one row per window.
    """
    logged_at = col("logged_at")
    events = requests.filter(logged_at.isNotNull()).select(
        "base_url",
        floor(epoch_seconds(logged_at) / int(gap.total_seconds())).alias("slot"),
        logged_at.alias("first_at"),
        logged_at.alias("last_at"),
        lit(1).alias("n_lines"),
        col("bytes").cast(WIDE_DECIMAL).alias("total_bytes"),
    )
    return _aggregate_periods(events, "slot").drop("slot")


def merge_periods(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each URL's bursts or periods that overlap or lie within ``gap`` of each other."""
    url_window = Window.partitionBy("base_url").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = intervals.withColumn(
        "after_pause", col("first_at") > max_previous_end + lit(gap)
    )
    with_period_ids = with_gap_flags.withColumn(
        "period", count_if("after_pause").over(url_window)
    )
    return _aggregate_periods(with_period_ids, "period").drop("period")

"""Request log jobs: validation and payload size statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmill.functions.clock import midnight
from lexmill.operators.logs import (
    clusters,
    distribution,
    requests,
    sketches,
    statistics,
)
from lexmill.operators.logs.store import DailyPayloadStore
from lexmill.operators.validation import OnError
from lexmill.plans.inputs import read_valid_requests
from lexmill.sources.filesystem import require_new_path
from lexmill.sources.scratch import materialize, resolve_output_path
from lexmill.sources.sinks import (
    rebalance_by_partition,
    write_lines,
    write_table,
    write_with_quarantine,
)
from lexmill.sources.tables import InputFormat, read_input, read_table, table_path

PERCENTS = (50, 95, 99)


def build_payload_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    on_error: OnError = "fail",
    input_format: InputFormat = "files",
) -> DataFrame:
    """Write a text report of the minimum, maximum, mean and variance of payload size per URL.

    The input is a log file, a directory of log files or, with ``input_format="table"``, a table of
    log lines. An invalid line fails the job unless ``on_error="drop"``. The report is sorted by URL,
    and the output directory must not exist. Returns the statistics with their report lines.
    """
    log = read_input(spark, input_path, "request_log", input_format)
    valid_df = requests.parse_valid_requests(log, on_error)
    require_new_path(spark, output)
    report = materialize(statistics.build_url_report(valid_df))
    write_lines(report, col("report_line"), output, order_by=["base_url"])
    return report


def add_log_load(
    spark: SparkSession, input_path: str, table: str, load_id: str
) -> DataFrame:
    """Merge a table of new log lines into stored daily statistics. Idempotent per ``load_id``."""
    log = read_input(spark, input_path, "request_log", "table")
    store = DailyPayloadStore(spark, table)
    store.add(load_id, requests.parse_valid_requests(log, "drop"))
    return store.statistics()


def payload_stats(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the payload report for the request log, dropping invalid lines."""
    log_path = table_path(data_dir, "request_log")
    output = resolve_output_path(spark, output)
    return build_payload_report(
        spark, log_path, output, on_error="drop", input_format="table"
    )


def parse_request_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write typed requests partitioned by day, and quarantine invalid lines with a reason."""
    parsed = requests.parse_lines(read_table(spark, data_dir, "request_log"))
    valid_df = parsed.filter(requests.is_valid_request()).select(
        *requests.TYPED_COLUMNS, requests.logged_day()
    )
    invalid_df = requests.get_invalid_lines(parsed)
    output = resolve_output_path(spark, output)
    return write_with_quarantine(
        rebalance_by_partition(valid_df, "day"), invalid_df, output, ["day"]
    ).drop("day")


def request_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's lines by validation status (valid or the failure reason)."""
    return requests.audit_log_lines(read_table(spark, data_dir, "request_log"))


def payload_daily_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = date(2025, 3, 24),
    output: str | None = None,
) -> DataFrame:
    """Write daily statistics for lines received before ``new_from``, then merge in later lines."""
    valid_df = read_valid_requests(spark, data_dir)
    is_new = col("received_at") >= midnight(new_from)
    store = DailyPayloadStore(spark, resolve_output_path(spark, output))
    store.add(f"before {new_from}", valid_df.filter(~is_new))
    store.add(f"from {new_from}", valid_df.filter(is_new))
    return store.statistics()


def payload_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payload statistics by URL, endpoint and method, including a grand total."""
    return statistics.rollup(read_valid_requests(spark, data_dir))


def payload_period_change(
    spark: SparkSession, data_dir: str, *, new_from: date = date(2025, 3, 17)
) -> DataFrame:
    """Compare each URL's payload statistics before ``new_from`` with those from that date on."""
    return statistics.compare_periods(read_valid_requests(spark, data_dir), new_from)


def payload_rolling_stats(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute rolling statistics per URL and day over a trailing window of ``days`` days."""
    return statistics.compute_rolling_statistics(
        read_valid_requests(spark, data_dir), days
    )


def payload_outliers(
    spark: SparkSession, data_dir: str, *, sigmas: int = 3
) -> DataFrame:
    """Find requests with payloads more than ``sigmas`` standard deviations from the URL's mean."""
    return statistics.find_outliers(read_valid_requests(spark, data_dir), sigmas)


def payload_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 payload sizes per URL."""
    return distribution.compute_percentiles(
        read_valid_requests(spark, data_dir), PERCENTS
    )


def payload_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a payload size histogram per URL with power-of-two buckets."""
    return distribution.compute_histogram(read_valid_requests(spark, data_dir))


def payload_top_endpoints(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` endpoints per URL by total bytes."""
    return distribution.get_top_endpoints(read_valid_requests(spark, data_dir), k)


def payload_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs by total bytes, with running totals to show traffic concentration."""
    return distribution.compute_traffic_share(read_valid_requests(spark, data_dir))


def approx_payload_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 payload sizes per URL and method without sorting each group."""
    valid_df = read_valid_requests(spark, data_dir)
    return sketches.estimate_percentiles(valid_df, ["base_url", "method"], PERCENTS)


def approx_distinct_endpoints(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a sketch per URL and day, then use them to estimate weekly distinct resource counts."""
    daily_sketches = sketches.build_daily_resource_sketches(
        read_valid_requests(spark, data_dir)
    )
    stored_sketches = write_table(
        rebalance_by_partition(daily_sketches, "day"),
        resolve_output_path(spark, output),
        ["day"],
    )
    return sketches.estimate_weekly_resources(stored_sketches)


def url_payload_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    min_lines: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Cluster URLs by payload size and spread, write the centroids and return the assignments."""
    features = materialize(
        clusters.compute_url_features(read_valid_requests(spark, data_dir), min_lines)
    )
    centroids = clusters.fit_centroids(features, k)
    assignments = features.withColumn("cluster", clusters.nearest_centroid(centroids))
    write_table(
        clusters.compute_cluster_centroids(assignments),
        resolve_output_path(spark, output),
    )
    return assignments

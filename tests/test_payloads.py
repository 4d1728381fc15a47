"""Tests for the request log jobs."""

import math
import statistics as plain
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lexmill.operators.logs import clusters, statistics
from lexmill.operators.logs.store import DailyPayloadStore
from lexmill.plans import payloads, payloads_sql
from lexmill.plans.inputs import read_valid_requests
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_jobs_with_sql,
    run_sql,
)
from tests.support.tables import read_rows, read_text_output

LEAST, GREATEST = -(2**63), 2**63 - 1


def group_valid_requests(data_dir, key_exprs, value_expr):
    """Return the ``value_expr`` values of the valid requests, grouped by ``key_exprs``."""
    groups = defaultdict(list)
    for *key, value in run_sql(
        f"SELECT {key_exprs}, {value_expr} FROM {payloads_sql.REQUESTS}", data_dir
    )[1]:
        groups[tuple(key)].append(value)
    return groups


@pytest.mark.parametrize("job", get_jobs_with_sql(payloads, payloads_sql))
def test_job_matches_reference_sql(spark, data_dir, job):
    result = getattr(payloads, job)(spark, data_dir)
    assert_matches_sql(result, getattr(payloads_sql, job.upper()), data_dir)


@pytest.mark.parametrize(
    "job", ["payload_percentiles", "payload_traffic_share", "payload_outliers"]
)
def test_salted_and_range_partitioned_plans_match_reference_sql(
    spark, awkward_dir, as_if_large, job
):
    result = getattr(payloads, job)(spark, awkward_dir)
    assert_matches_sql(result, getattr(payloads_sql, job.upper()), awkward_dir)


PAYLOAD_SIZES = st.one_of(st.integers(-5, 5), st.integers(LEAST, GREATEST))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    groups=st.lists(
        st.lists(PAYLOAD_SIZES, min_size=1, max_size=14), min_size=40, max_size=40
    )
)
@example(
    groups=[
        [1, 1, 3],
        [LEAST, GREATEST],
        [GREATEST] * 50,
        [LEAST] * 50 + [GREATEST],
        [GREATEST] * 9 + [LEAST],
        *[[0] * n_zeros + [size] for n_zeros in (8, 9, 10) for size in range(-12, 13)],
    ]
)
def test_mean_variance_and_outliers_are_exact_for_all_64_bit_sizes(spark, groups):
    rows = []
    expected_stats = []
    expected_outliers = []
    for url, sizes in enumerate(groups):
        total, count = sum(sizes), len(sizes)
        mean = abs(total) // count * (1 if total >= 0 else -1)
        variance = sum((size - mean) ** 2 for size in sizes) // count
        expected_stats.append(
            (url, count, total, min(sizes), max(sizes), mean, variance)
        )
        rows += [(0, url, "/", size) for size in sizes]
        outliers = [size for size in sizes if (size - mean) ** 2 > 9 * variance]
        expected_outliers += [(0, url, "/", size, mean, variance) for size in outliers]
    requests_df = spark.createDataFrame(
        rows, ["line_id", "base_url", "endpoint", "bytes"]
    )
    assert_rows_equal(
        statistics.compute_statistics(requests_df, "base_url"), expected_stats
    )
    assert_rows_equal(statistics.find_outliers(requests_df, 3), expected_outliers)


class TestFileToReport:
    LINES = [
        "http://b.example,/x,GET,512B",
        "http://a.example,/x,GET,1B",
        "http://a.example,/y,POST,1B",
        "http://b.example,/y,PUT,2KB",
        "http://c.example,/x,GET,7KB",
        "http://a.example,/z,GET,3B",
        "http://b.example,/z,GET,1MB",
    ]
    REPORT = [
        "(http://a.example,1B,3B,1B,1B)",
        "(http://b.example,512B,1048576B,350378B,243740151353B)",
        "(http://c.example,7168B,7168B,7168B,0B)",
    ]

    def test_writes_sorted_report_and_refuses_to_overwrite(self, spark, tmp_path):
        log_path = tmp_path / "access.log"
        output_dir = tmp_path / "out"
        log_path.write_text("\n".join(self.LINES))
        payloads.build_payload_report(spark, log_path, output_dir)
        with pytest.raises(FileExistsError):
            payloads.build_payload_report(spark, log_path, output_dir)
        assert read_text_output(output_dir) == self.REPORT

    def test_malformed_line_fails_job_unless_dropped(self, spark, tmp_path):
        log_path = tmp_path / "access.log"
        output_dir = tmp_path / "out"
        log_path.write_text("\n".join([*self.LINES, "http://a.example,/x,GET,1GB"]))
        with pytest.raises(PySparkException, match=r"bad log line \(bad_size\).*1GB"):
            payloads.build_payload_report(spark, log_path, output_dir)
        assert not output_dir.exists()
        payloads.build_payload_report(spark, log_path, output_dir, on_error="drop")
        assert read_text_output(output_dir) == self.REPORT


def test_every_line_is_written_to_day_partition_or_quarantined(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "out"
    accepted_df = payloads.parse_request_log(spark, awkward_dir, output=output_dir)
    quarantined_rows = spark.read.parquet(str(output_dir / "quarantine")).collect()
    assert accepted_df.count() + len(quarantined_rows) == len(
        read_rows(awkward_dir, "request_log")
    )
    reasons = {row.line: row.reason for row in quarantined_rows}
    assert [reasons[line] for line in (None, "a,b,c", ",,,")] == [
        "empty",
        "short",
        "bad_size",
    ]
    assert (output_dir / "accepted" / "day=2025-03-03").is_dir()


def test_daily_statistics_are_independent_of_batching(spark, awkward_dir, tmp_path):
    requests_df = read_valid_requests(spark, awkward_dir)
    store = DailyPayloadStore(spark, tmp_path)
    for batch in (0, 1, 1):
        store.add(f"part {batch}", requests_df.where(f"line_id % 3 = {batch}"))
    store.compact()
    for batch in (0, 2, 3):
        store.add(f"part {batch}", requests_df.where(f"line_id % 3 = {batch}"))
    assert_matches_sql(
        store.statistics(), payloads_sql.PAYLOAD_DAILY_MERGE, awkward_dir
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = group_valid_requests(data_dir, "base_url, method", "bytes")
    estimates = payloads.approx_payload_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        sizes = sorted(groups[row.base_url, row.method])
        assert row.n_lines == len(sizes)
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile - 0.5) * len(sizes) / 100))
            max_rank = math.ceil((percentile + 0.5) * len(sizes) / 100)
            assert (
                sizes[min_rank - 1]
                <= row[f"p{percentile}_bytes"]
                <= sizes[max_rank - 1]
            )


def test_approx_weekly_distinct_endpoints_are_within_five_percent(spark, data_dir):
    groups = group_valid_requests(
        data_dir, "base_url, date_trunc('week', received_at)::DATE", "endpoint"
    )
    estimates = payloads.approx_distinct_endpoints(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        endpoints = groups[row.base_url, row.week]
        assert row.n_lines == len(endpoints)
        assert row.distinct_estimate == pytest.approx(
            len(set(endpoints)), rel=0.05, abs=2
        )


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points, k):
    """Return the lowest k-means cost over 40 random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster_id].mean(axis=0) for cluster_id in set(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_url_clusters_are_near_optimal_and_centroids_are_written(
    spark, data_dir, tmp_path
):
    result = payloads.url_payload_clusters(spark, data_dir, output=tmp_path / "centres")
    log_sizes_by_url = {
        url: [math.log1p(max(size, 0)) for size in sizes]
        for (url,), sizes in group_valid_requests(data_dir, "base_url", "bytes").items()
        if len(sizes) >= 10
    }
    expected = [
        (url, plain.fmean(values), plain.pstdev(values))
        for url, values in log_sizes_by_url.items()
    ]
    assert_rows_equal(result.drop("cluster"), expected)

    result_pdf = result.toPandas()
    points = result_pdf[["mean_log", "spread_log"]].to_numpy()
    labels = result_pdf["cluster"].to_numpy()
    k = min(6, len(points))
    assert set(labels) == set(range(k))
    centroids = [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        range(len(labels)), labels
    ].sum() <= 1.5 * compute_best_kmeans_cost(points, k)
    expected_centroids = [
        (i, (labels == i).sum(), *map(float, centroid))
        for i, centroid in enumerate(centroids)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "centres")), expected_centroids)


def test_no_cluster_is_empty_when_most_points_are_duplicates(spark):
    rows = [(1.0, 1.0)] * 500 + [(1.0 + 10.0**-i, 1.0) for i in range(6)]
    points_df = spark.createDataFrame(rows, "mean_log double, spread_log double")
    cluster_col = clusters.nearest_centroid(clusters.fit_centroids(points_df, 6))
    assert points_df.select(cluster_col).distinct().count() == 6

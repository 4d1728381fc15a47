"""Streaming jobs that incrementally process new Parquet files in a data directory's tables.

Each call processes the available files and stops. A later call with the same ``output`` resumes
from the checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep running.
Each micro-batch reads at most ``files_per_batch`` files. Files may arrive out of order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.entities.responses import enrich_delivery
from lexmill.sources.scratch import resolve_output_path
from lexmill.sources.tables import read_table, table_path
from lexmill.streaming import cases, corpus, logs
from lexmill.streaming.job import FILES_PER_BATCH, read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table, files_per_batch)


def stream_ngram_index(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    min_count: int = 3,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the n-gram index from new corpus lines."""
    job = corpus.NgramIndexStream(
        spark, resolve_output_path(spark, output), n, min_count
    )
    return job.run(
        _read_table_stream(spark, data_dir, "corpus_lines", files_per_batch),
        every=every,
    )


def stream_payload_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update per-URL payload statistics from the request log."""
    job = logs.PayloadStatsStream(spark, resolve_output_path(spark, output))
    return job.run(
        _read_table_stream(spark, data_dir, "request_log", files_per_batch), every=every
    )


def stream_payload_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly statistics per URL, quarantining lines that arrive over an hour late."""
    job = logs.HourlyPayloadStream(spark, resolve_output_path(spark, output))
    return job.run(
        _read_table_stream(spark, data_dir, "request_log", files_per_batch), every=every
    )


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the request log into a typed table exactly once, deduplicating redelivered lines."""
    job = logs.LogIngestStream(spark, resolve_output_path(spark, output))
    return job.run(
        _read_table_stream(spark, data_dir, "request_log", files_per_batch), every=every
    )


def stream_url_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize requests per URL, starting a new session after a gap of over 30 minutes."""
    job = logs.UrlActivityStream(spark, resolve_output_path(spark, output))
    return job.run(
        _read_table_stream(spark, data_dir, "request_log", files_per_batch), every=every
    )


def stream_index_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean, enrich, store and index cases as their files arrive."""
    enrich = partial(
        enrich_delivery, responses=read_table(spark, data_dir, "tagger_responses")
    )
    job = cases.CaseIndexStream(spark, resolve_output_path(spark, output), enrich)
    return job.run(
        _read_table_stream(spark, data_dir, "case_updates", files_per_batch),
        every=every,
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each saved search that matches an incoming case file."""
    searches = read_table(spark, data_dir, "saved_searches")
    job = cases.SearchAlertStream(spark, resolve_output_path(spark, output), searches)
    return job.run(
        _read_table_stream(spark, data_dir, "case_updates", files_per_batch),
        every=every,
    )


def stream_case_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join incoming case files to the tagger responses that follow within an hour."""
    job = cases.CaseEnrichmentStream(spark, resolve_output_path(spark, output))
    updates = _read_table_stream(spark, data_dir, "case_updates", files_per_batch)
    responses = _read_table_stream(spark, data_dir, "tagger_responses", files_per_batch)
    return job.run(updates, responses, every=every)

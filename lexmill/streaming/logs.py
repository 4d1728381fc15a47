"""Streaming jobs over the request log. Malformed lines never fail a job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lexmill.functions.clock import hour_start
from lexmill.operators.logs import requests
from lexmill.operators.logs.activity import aggregate_bursts, merge_periods
from lexmill.operators.logs.statistics import moments_to_statistics, compute_moments
from lexmill.operators.logs.store import merge_stored_moments
from lexmill.operators.skew import skew_join
from lexmill.sources.ledger import TableLayout, LoadId
from lexmill.sources.scratch import materialize
from lexmill.streaming.job import StreamJob, collect_timestamp_literal


class PayloadStatsStream(StreamJob):
    """Maintain running payload statistics per URL, regardless of arrival order.

    The state holds one row of moments per URL, and each batch upserts only the URLs it changed.
    """

    stateful = True
    output_mode = "update"

    def transform(self, log: DataFrame) -> DataFrame:
        return compute_moments(requests.parse_valid_requests(log, "drop"), "base_url")

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        with self.ledger.load(batch_id) as load:
            load.write(
                "statistics",
                moments_to_statistics(batch).drop("total_bytes"),
                TableLayout(["base_url"]),
            )

    def result(self) -> DataFrame:
        return self.ledger.read("statistics")


class HourlyPayloadStream(StreamJob):
    """Aggregate payload statistics per URL and event-time hour, routing late lines to a side table.

    Lateness depends only on a line's ``logged_at`` and ``received_at``, not on batch boundaries.
    Moments are additive, so each batch is merged with the stored hours it spans, regardless of age.
    """

    KEYS = ("base_url", "hour_start")

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self._lateness = lateness

    def transform(self, log: DataFrame) -> DataFrame:
        return requests.parse_valid_requests(log, "drop")

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        max_delay = lit(self._lateness)
        is_on_time = (col("logged_at") >= col("received_at") - max_delay).eqNullSafe(
            True
        )
        hour = hour_start("logged_at").alias("hour_start")
        moments = compute_moments(batch.filter(is_on_time), "base_url", hour)
        if self.ledger.has_table("hours"):
            moments = materialize(moments)
            min_hour, max_hour = (
                collect_timestamp_literal(moments, agg("hour_start"))
                for agg in (F.min, F.max)
            )
            stored_moments = self.ledger.read("hours").filter(
                col("hour_start").between(min_hour, max_hour)
            )
            moments = merge_stored_moments(stored_moments, moments, self.KEYS)
        with self.ledger.load(batch_id) as load:
            load.write("hours", moments, TableLayout(self.KEYS, sort_by=["hour_start"]))
            load.write("late_lines", batch.filter(~is_on_time))

    def result(self) -> DataFrame:
        return moments_to_statistics(self.ledger.read("hours")).drop("total_bytes")

    def late_lines(self) -> DataFrame:
        """Return the valid lines that were excluded for arriving late."""
        return self.ledger.read("late_lines")


class LogIngestStream(StreamJob):
    """Load deduplicated log lines into a typed table and quarantine invalid ones.

    Duplicates share the same ``received_at``, so a batch is checked only against the stored ids in
    its own time range. Unlike watermark-based deduplication, this needs no streaming state and
    never drops late data.
    """

    def transform(self, log: DataFrame) -> DataFrame:
        return log

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        parsed_lines = materialize(requests.parse_for_routing(batch.distinct()))
        valid_lines = parsed_lines.filter(requests.is_valid_request()).select(
            *requests.TYPED_COLUMNS, "received_at"
        )
        with self.ledger.load(batch_id) as load:
            for table, df in (
                ("requests", valid_lines),
                ("quarantine", requests.get_invalid_lines(parsed_lines)),
            ):
                load.write(table, self.not_yet_in(table, df, ["line_id"]))

    def result(self) -> DataFrame:
        return self.ledger.read("requests").drop("received_at")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their rejection reasons."""
        return self.ledger.read("quarantine")


class UrlActivityStream(StreamJob):
    """Sessionize each URL's traffic into activity periods, including those still open.

    An arbitrarily late line can bridge two periods, which rules out watermarked session windows.
    Instead, each batch is merged with the stored periods it could affect, and the changes are
    upserted. A period merged into another is tombstoned with ``n_lines = 0``.
    """

    KEYS = ("base_url", "first_at")

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._gap = gap

    def transform(self, log: DataFrame) -> DataFrame:
        return requests.parse_valid_requests(log, "drop").select(
            "base_url", "logged_at", "bytes"
        )

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        bursts = aggregate_bursts(batch, self._gap)
        if self.ledger.has_table("periods"):
            periods = self._changes(materialize(bursts))
        else:
            periods = merge_periods(bursts, self._gap)
        with self.ledger.load(batch_id) as load:
            load.write("periods", periods, TableLayout(self.KEYS))

    def _changes(self, bursts: DataFrame) -> DataFrame:
        cutoff = F.min("first_at") - lit(self._gap)
        recent_periods = self.result().filter(
            col("last_at") >= collect_timestamp_literal(bursts, cutoff)
        )
        url_cutoffs = materialize(bursts.groupBy("base_url").agg(cutoff.alias("since")))
        candidates = skew_join(recent_periods, url_cutoffs, ["base_url"])
        candidates = materialize(
            candidates.filter(col("last_at") >= col("since")).drop("since")
        )
        merged = materialize(merge_periods(bursts.unionByName(candidates), self._gap))
        superseded = candidates.join(merged, list(self.KEYS), "left_anti")
        return merged.unionByName(superseded.withColumn("n_lines", lit(0)))

    def result(self) -> DataFrame:
        return self.ledger.read("periods").filter(col("n_lines") > 0)

"""Streaming jobs for case files: indexing, search alerts and enrichment with tagger responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    least,
    lit,
    when,
)

from lexmill.functions.annotations import (
    OUTSIDE_TAG,
    entity_kind,
    token_tag,
    token_text,
)
from lexmill.functions.case_fields import CASE_FIELDS, TAGGED_FIELDS, TEXT_FIELDS
from lexmill.operators.cases import parsing
from lexmill.operators.cases.collection import Collection, Enricher
from lexmill.operators.entities.responses import is_usable, parse_responses
from lexmill.operators.search.index import analyze
from lexmill.operators.search.matching import (
    filter_matching_documents,
    explode_query_terms,
)
from lexmill.operators.skew import skew_join
from lexmill.sources.ledger import TableLayout, LoadId
from lexmill.sources.scratch import materialize
from lexmill.streaming.job import StreamJob, collect_timestamp_literal


class CaseIndexStream(StreamJob):
    """Cleans, enriches, upserts and indexes incoming files, keeping the latest version of each."""

    def __init__(self, spark: SparkSession, path: str, enrich: Enricher):
        super().__init__(spark, path)
        self.collection = Collection(spark, path)
        self._enrich = enrich

    def transform(self, updates: DataFrame) -> DataFrame:
        return updates

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        self.collection.upsert(batch, self._enrich, batch_id)

    def result(self) -> DataFrame:
        cases = self.collection.versioned_cases()
        return cases.select(
            *CASE_FIELDS, "file_id", col("updated_at").alias("modified_at")
        )


class SearchAlertStream(StreamJob):
    """Records one alert for each ``any`` or ``all`` search that an incoming file matches.

    Files may be redelivered in any order. Duplicates keep their original ``received_at``, so
    deduplication only checks existing alerts within the batch's time range.
    """

    def __init__(self, spark: SparkSession, path: str, searches: DataFrame):
        super().__init__(spark, path)
        self._wanted = materialize(explode_query_terms(searches, ["any", "all"]))

    def transform(self, updates: DataFrame) -> DataFrame:
        parsed = parsing.parse_files(parsing.filter_case_files(updates))
        return parsing.with_text_fields(parsing.filter_well_formed(parsed))

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        doc_keys = ["file_id", "id", "received_at"]
        doc_terms = analyze(batch, TEXT_FIELDS, doc_keys).select(
            *doc_keys, "field", explode(array_distinct("terms")).alias("term")
        )
        alerts = materialize(
            filter_matching_documents(
                skew_join(doc_terms, self._wanted, ["field", "term"]), doc_keys
            )
        )
        with self.ledger.load(batch_id) as txn:
            txn.write(
                "alerts", self.not_yet_in("alerts", alerts, ["search_id", "file_id"])
            )

    def result(self) -> DataFrame:
        return self.ledger.read("alerts")


class CaseEnrichmentStream(StreamJob):
    """Joins incoming files to tagger responses that follow within ``timeout`` and stores outcomes.

    File arrivals and responses are both stored as events. Each batch is combined with the stored
    events for the same files and time range, so either side may arrive arbitrarily late. A file's
    outcome is written on arrival and upserted with each response, so the latest files are emitted
    without waiting for more input.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self._patience = lit(timeout)

    def transform(self, updates: DataFrame, responses: DataFrame) -> DataFrame:
        arrival_events = parsing.filter_case_files(updates).select(
            "file_id", col("received_at").alias("at"), lit(False).alias("is_answer")
        )
        response_events = parse_responses(responses).filter(is_usable())
        response_events = response_events.select(
            "file_id",
            col("responded_at").alias("at"),
            lit(True).alias("is_answer"),
            "field",
            _extract_entities().alias("entities"),
        )
        return response_events.unionByName(arrival_events, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        with self.ledger.load(batch_id) as txn:
            events = txn.write("events", batch, TableLayout(sort_by=["at"]))
            if self.ledger.has_table("events"):
                events = materialize(events.unionByName(self._stored_around(events)))
            txn.write(
                "outcomes",
                _compute_outcomes(events, self._patience),
                TableLayout(["file_id"]),
            )

    def _stored_around(self, events: DataFrame) -> DataFrame:
        """Return the stored arrivals that ``events`` may affect and all candidate responses."""
        min_ts, max_ts = (
            collect_timestamp_literal(events, agg_fn("at")) for agg_fn in (F.min, F.max)
        )
        in_time_range = col("at").between(
            min_ts - self._patience, max_ts + self._patience
        )
        stored_events = self.ledger.read("events").filter(in_time_range)
        stored_events = stored_events.filter(col("is_answer") | (col("at") <= max_ts))
        affected_file_ids = materialize(events.select("file_id").distinct())
        return skew_join(stored_events, affected_file_ids, ["file_id"], "left_semi")

    def result(self) -> DataFrame:
        return self.ledger.read("outcomes").drop("received_at")

    def overdue(self) -> DataFrame:
        """Return incomplete files that timed out before the latest file was received."""
        outcomes = self.ledger.read("outcomes")
        max_received_at = collect_timestamp_literal(outcomes, F.max("received_at"))
        return outcomes.filter(
            ~col("complete") & (col("received_at") + self._patience < max_received_at)
        )


def _extract_entities() -> Column:
    """Extract the distinct entities from a parsed response, formatted as ``KIND:token``."""

    def format_entity(token: Column) -> Column:
        kind = entity_kind(token_tag(token))
        return when(kind != OUTSIDE_TAG, concat_ws(":", kind, token_text(token)))

    tokens = flatten(array_compact("sentences.tokens"))
    return array_distinct(array_compact(F.transform(tokens, format_entity)))


def _compute_outcomes(events: DataFrame, timeout: Column) -> DataFrame:
    """Compute each received file's enrichment outcome from the responses within ``timeout``."""
    arrivals = events.filter(~col("is_answer")).select(
        "file_id", col("at").alias("received_at")
    )
    arrivals = materialize(arrivals.distinct())
    received_at = col("received_at")
    responses = skew_join(events.filter("is_answer"), arrivals, ["file_id"])
    responses = responses.filter(col("at").between(received_at, received_at + timeout))
    events = responses.unionByName(arrivals, allowMissingColumns=True)
    field_counts = [count_if(col("field") == field) for field in TAGGED_FIELDS]
    response_counts = events.groupBy("file_id", "received_at").agg(
        count("field").alias("n_responses"),
        (least(*field_counts) > 0).alias("complete"),
    )
    entity_counts = (
        events.select("file_id", explode("entities").alias("entity"))
        .groupBy("file_id")
        .agg(count_distinct("entity").alias("n_entities"))
    )
    return response_counts.join(entity_counts, "file_id", "left").fillna(
        0, ["n_entities"]
    )

"""The persisted case collection and its inverted index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from lexmill.functions.case_fields import CASE_FIELDS
from lexmill.operators.cases import parsing
from lexmill.operators.ranking import first_per_group
from lexmill.operators.search.index import (
    TERM_STAT_COLUMNS,
    SearchIndex,
    build_term_dictionary,
    compute_field_statistics,
    build_postings,
)
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import OnError
from lexmill.sources.ledger import TableLayout, Ledger, LoadTransaction, LoadId
from lexmill.sources.pruning import prune_by_values
from lexmill.sources.scratch import materialize, scratch_scope

# Adds the three entity lists to cases that already have their text fields and ``file_id``.
Enricher = Callable[[DataFrame], DataFrame]

VERSION_COLUMNS = ("updated_at", "file_id")

# A new row in ``versions`` supersedes the earlier case with the same id, along with its postings.
VERSIONS_LAYOUT = TableLayout(keys=["id"], sort_by=["id"])
CASES_LAYOUT = TableLayout(keys=["id"], owner="versions", sort_by=["id"])
POSTINGS_LAYOUT = TableLayout(
    keys=["id"], owner="versions", partition_by=["field"], sort_by=["term"]
)
DICTIONARY_LAYOUT = TableLayout(keys=["field", "term"], sort_by=["term"])
TABLES = (
    "versions",
    "cases",
    "postings",
    "dictionary",
    "field_stats",
    "rejected",
    "receipts",
)


class Collection:
    """Cases keyed by id, updated together with their postings, dictionary and field statistics.

    The ``cases`` table holds only the eight case fields; lineage is tracked in ``versions``.
    Updates are incremental: only the affected cases are written and analysed. Superseded rows are
    hidden from reads immediately, and ``compact`` removes them from the data files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path)

    def replace(
        self, files: DataFrame, enrich: Enricher, on_error: OnError = "fail"
    ) -> Collection:
        """Overwrite the collection with the cases in ``files``. Later updates take precedence."""
        with scratch_scope(self.ledger.spark), self.ledger.load(afresh=True) as txn:
            cases = parsing.materialize_clean_cases(files, on_error)
            self._write(txn, _build_versions(cases), enrich(cases), is_first=True)
        self.ledger.retire_unused(*TABLES)
        return self

    def upsert(
        self, updates: DataFrame, enrich: Enricher, load_id: LoadId | None = None
    ) -> None:
        """Upsert files by id, keeping the full record with the greatest ``(modified_at, file_id)``.

        Malformed files are quarantined. Batches may be replayed and may arrive out of order.
        """
        if load_id is not None and self.ledger.has_applied(load_id):
            return
        with scratch_scope(self.ledger.spark), self.ledger.load(load_id) as txn:
            parsed = materialize(
                parsing.parse_files(parsing.filter_case_files(updates))
            )
            txn.write("rejected", parsing.filter_malformed(parsed))
            well_formed = parsing.filter_well_formed(parsed).withColumnRenamed(
                "modified_at", "updated_at"
            )
            latest = first_per_group(
                well_formed, ["id"], [desc(name) for name in VERSION_COLUMNS]
            )
            is_newer = struct(*VERSION_COLUMNS) > col("held_version")
            self._store(txn, latest, is_newer, enrich, load_id)

    def put(
        self, files: DataFrame, enrich: Enricher, load_id: LoadId | None = None
    ) -> None:
        """Write the files of one folder, overwriting any existing case with the same id.

        For duplicate ids, the greatest file name wins. ``receipts`` records the status of every file.
        """
        if load_id is not None and self.ledger.has_applied(load_id):
            return
        with scratch_scope(self.ledger.spark), self.ledger.load(load_id) as txn:
            parsed = materialize(parsing.parse_files(parsing.filter_case_files(files)))
            malformed = parsing.filter_malformed(parsed).select("file_id", "raw_bytes")
            receipts = parsing.audit_files(files, parsed).join(
                malformed, "file_id", "left"
            )
            txn.write(
                "receipts", receipts.withColumn("delivery", _load_id_literal(load_id))
            )
            deduplicated = first_per_group(
                parsing.filter_well_formed(parsed), ["id"], [desc("file_name")]
            )
            self._store(txn, deduplicated, lit(True), enrich, load_id)

    def delete(self, ids: DataFrame) -> None:
        """Write tombstones for the cases in ``ids``. Only a later version restores a case."""
        with scratch_scope(self.ledger.spark), self.ledger.load() as txn:
            existing = _filter_by_ids(
                self.versions(), materialize(ids.select("id").distinct())
            )
            self._write(
                txn, existing.withColumn("deleted", lit(True)), self.cases().limit(0)
            )

    def _store(
        self,
        txn: LoadTransaction,
        files: DataFrame,
        should_update: Column,
        enrich: Enricher,
        load_id: LoadId | None,
    ) -> None:
        """Write parsed files, one per id, where the id is new or ``should_update`` is true."""
        is_first = not self.ledger.has_table("versions")
        n_writes = lit(1)
        files = materialize(parsing.with_text_fields(files))
        if not is_first:
            existing = _filter_by_ids(
                self.ledger.read("versions"), materialize(files.select("id"))
            )
            existing = existing.select(
                "id", struct(*VERSION_COLUMNS).alias("held_version"), "n_writes"
            )
            is_new = col("n_writes").isNull()
            files = materialize(
                files.join(existing, "id", "left").filter(is_new | should_update)
            )
            n_writes += coalesce("n_writes", lit(0))
        self._write(
            txn, _build_versions(files, load_id, n_writes), enrich(files), is_first
        )

    def _write(
        self,
        txn: LoadTransaction,
        versions: DataFrame,
        cases: DataFrame,
        is_first: bool = False,
    ) -> None:
        """Write new versions and their cases, and update the index incrementally."""
        versions = txn.write("versions", versions, VERSIONS_LAYOUT)
        cases = txn.write("cases", cases.select(*CASE_FIELDS), CASES_LAYOUT)
        added_terms = build_term_dictionary(
            txn.write(
                "postings", _partition_by_term(build_postings(cases)), POSTINGS_LAYOUT
            )
        )
        if is_first:
            txn.write(
                "field_stats",
                compute_field_statistics(
                    txn.write("dictionary", added_terms, DICTIONARY_LAYOUT)
                ),
            )
            return
        previous_index = self.index()
        term_keys = ["field", "term"]
        removed_terms = build_term_dictionary(
            build_postings(_filter_by_ids(self.cases(), versions.select("id")))
        )
        deltas = materialize(
            added_terms.union(
                removed_terms.withColumns({n: -col(n) for n in TERM_STAT_COLUMNS})
            )
        )
        affected_terms = previous_index.dictionary.join(
            deltas, term_keys, "left_semi"
        ).unionByName(deltas)
        updated_terms = affected_terms.groupBy(*term_keys).agg(
            *[F.sum(name).alias(name) for name in TERM_STAT_COLUMNS]
        )
        txn.write("dictionary", updated_terms, DICTIONARY_LAYOUT)
        totals = previous_index.field_stats.select(
            "field", col("n_docs").alias("n_first"), "total_terms"
        )
        txn.replace(
            "field_stats",
            compute_field_statistics(totals.union(deltas.select(*totals.columns))),
        )

    def compact(self) -> None:
        """Rewrite the current rows as a single load, without re-analysing any case."""
        index = self.index()
        with self.ledger.load() as txn:
            txn.replace("versions", self.ledger.read("versions"), VERSIONS_LAYOUT)
            txn.replace("cases", self.cases(), CASES_LAYOUT)
            txn.replace("postings", _partition_by_term(index.postings), POSTINGS_LAYOUT)
            txn.replace("dictionary", index.dictionary, DICTIONARY_LAYOUT)
        self.ledger.retire_unused(*TABLES)

    def cases(self) -> DataFrame:
        """Return the current cases in their fixed eight-field schema."""
        return self.ledger.read("cases")

    def versions(self) -> DataFrame:
        """Return each case's file, ``delivery``, ``n_writes`` and, for updates, ``updated_at``."""
        return self.ledger.read("versions").filter(~col("deleted"))

    def versioned_cases(self) -> DataFrame:
        """Return the cases joined with their ``versions`` metadata."""
        return self.cases().join(self.versions(), "id")

    def index(self) -> SearchIndex:
        """Return a snapshot of the index, unaffected by later updates to the collection."""
        dictionary = self.ledger.read("dictionary").filter(col("df") > 0)
        postings, field_stats = map(self.ledger.read, ("postings", "field_stats"))
        return SearchIndex(postings, dictionary, field_stats)

    def rejected(self) -> DataFrame:
        """Return the malformed files quarantined by ``upsert``, deduplicated by ``file_id``."""
        return self.ledger.read("rejected").dropDuplicates(["file_id"])

    def receipts(self) -> DataFrame:
        """Return the ``status`` of each file passed to ``put``, with raw bytes if malformed."""
        return self.ledger.read("receipts")


def _load_id_literal(load_id: LoadId | None) -> Column:
    return lit(load_id).cast("string")


def _build_versions(
    files: DataFrame, load_id: LoadId | None = None, n_writes: Column | int = 1
) -> DataFrame:
    updated_at = col("updated_at") if "updated_at" in files.columns else lit(None)
    return files.select(
        "id",
        "file_id",
        "file_name",
        updated_at.cast("timestamp_ntz").alias("updated_at"),
        _load_id_literal(load_id).alias("delivery"),
        lit(n_writes).cast("bigint").alias("n_writes"),
        lit(False).alias("deleted"),
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df``, which has at most one row per ``id``, with the materialized ``ids``."""
    weighted_ids = ids.withColumn("n_rows", lit(1))
    return skew_join(
        prune_by_values(df, "id", ids),
        weighted_ids,
        ["id"],
        "left_semi",
        weight="n_rows",
    )


def _partition_by_term(postings: DataFrame) -> DataFrame:
    """Range-partition so each file covers a narrow term range. Including id splits hot terms."""
    return postings.repartitionByRange("field", "term", "id")

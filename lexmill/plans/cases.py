"""Legal case jobs: collection builds and updates, audits, exports and catchphrase analysis."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from lexmill.functions.case_fields import CASE_FIELDS
from lexmill.operators.cases import catchphrases, parsing
from lexmill.operators.cases.collection import Collection, Enricher
from lexmill.operators.cases.history import version_history
from lexmill.operators.corpus.ngrams import build_index_entries
from lexmill.operators.entities.gazetteer import enrich_from_gazetteer
from lexmill.operators.entities.lists import with_empty_lists
from lexmill.operators.entities.models import EntityModel, enrich_with_model
from lexmill.operators.entities.responses import enrich_delivery, enrich_from_responses
from lexmill.operators.search.index import diff_postings, build_postings
from lexmill.operators.search.matching import match_terms
from lexmill.operators.similarity.cosine import find_cosine_pairs, compute_tfidf_weights
from lexmill.operators.validation import OnError
from lexmill.plans.inputs import (
    read_clean_cases,
    read_enriched_cases,
    entity_model,
    read_parsed_cases,
    build_enriched_collection,
)
from lexmill.sources.filesystem import escape_glob, require_existing_path
from lexmill.sources.scratch import materialize, resolve_output_path
from lexmill.sources.sinks import write_lines, write_table, write_with_quarantine
from lexmill.sources.tables import (
    InputFormat,
    read_input,
    read_parquet,
    read_table,
    table_path,
)


def _read_tagger_responses(
    spark: SparkSession, path: str, input_format: InputFormat
) -> DataFrame:
    """Read the tagger responses. For directory input, they must be keyed by ``file_name``."""
    if input_format == "table":
        return read_parquet(spark, path, "tagger_responses")
    responses_df = spark.read.parquet(escape_glob(require_existing_path(spark, path)))
    if "file_name" not in responses_df.columns:
        raise ValueError("responses for the files of a folder need a file_name column")
    return responses_df.withColumn("file_id", xxhash64("file_name"))


def _build_enricher(
    spark: SparkSession,
    responses: str | None,
    gazetteer: str | None,
    model: str | EntityModel | None,
    input_format: InputFormat,
    is_delivery: bool = False,
) -> Enricher:
    if sum(source is not None for source in (responses, gazetteer, model)) > 1:
        raise ValueError("give at most one of responses, gazetteer and model")
    if responses is not None:
        responses_df = _read_tagger_responses(spark, responses, input_format)
        return partial(
            enrich_delivery if is_delivery else enrich_from_responses,
            responses=responses_df,
        )
    if gazetteer is not None:
        return partial(
            enrich_from_gazetteer, gazetteer=read_parquet(spark, gazetteer, "gazetteer")
        )
    if model is not None:
        return partial(enrich_with_model, model=entity_model(spark, model))
    return with_empty_lists


def build_collection(
    spark: SparkSession,
    input_path: str,
    collection: str,
    *,
    responses: str | None = None,
    gazetteer: str | None = None,
    model: str | EntityModel | None = None,
    on_error: OnError = "fail",
    input_format: InputFormat = "files",
) -> DataFrame:
    """Clean, enrich, store and index a directory of XML cases, replacing any existing collection.

    Entities come from a table of tagger ``responses``, a ``gazetteer``, or a ``model`` (an
    ``EntityModel``, or the path to a saved tagger or a weights table). Responses are keyed by
    ``file_name``. With ``input_format="table"``, the input is a table of files and responses are
    keyed by ``file_id``. A malformed file fails the job unless ``on_error="drop"``; a failed job
    leaves the existing collection unchanged. Returns the stored cases.
    """
    files = read_input(spark, input_path, "case_files", input_format)
    enrich = _build_enricher(spark, responses, gazetteer, model, input_format)
    return Collection(spark, collection).replace(files, enrich, on_error).cases()


def update_collection(
    spark: SparkSession,
    updates: str,
    collection: str,
    *,
    responses: str | None = None,
    gazetteer: str | None = None,
    model: str | EntityModel | None = None,
    input_format: InputFormat = "table",
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a table or directory of delivered case files into a stored collection and its index.

    For table input, the most recently modified version is kept. With ``input_format="files"``, the
    input is a directory of XML files, each of which overwrites the stored case with the same ID.
    Malformed files are quarantined. A ``delivery`` whose name is already recorded is skipped.
    Returns the cases.
    """
    files = read_input(spark, updates, "case_updates", input_format)
    enrich = _build_enricher(
        spark, responses, gazetteer, model, input_format, is_delivery=True
    )
    store = Collection(spark, collection)
    merge = store.upsert if input_format == "table" else store.put
    merge(files, enrich, delivery)
    return store.cases()


def delivery_receipts(spark: SparkSession, collection: str) -> DataFrame:
    """Report each file in the delivered directories as stored, superseded, malformed or skipped."""
    return (
        Collection(spark, collection)
        .receipts()
        .select("delivery", "file_name", "id", "status")
    )


def withdraw_cases(spark: SparkSession, collection: str, requests: str) -> DataFrame:
    """Delete the cases that mention the requested people, and report the index changes.

    ``requests`` is a table of saved searches; only term searches restricted to ``person`` are used.
    Returns each term in a deleted case with its old and new document frequency, and the updated
    totals for its field.
    """
    searches = read_parquet(spark, requests, "saved_searches")
    searches = searches.filter(col("search_fields") == lit(["person"]))
    store = Collection(spark, collection)
    join_keys = ["field", "term"]
    old_index = store.index()
    store.delete(match_terms(old_index, searches))
    new_index = store.index()
    return (
        old_index.dictionary.select(*join_keys, col("df").alias("old_df"))
        .join(
            new_index.dictionary.select(*join_keys, col("df").alias("new_df")),
            join_keys,
            "left",
        )
        .fillna(0)
        .filter(col("old_df") != col("new_df"))
        .join(new_index.field_stats.drop("avg_len"), "field")
    )


def compact_collection(spark: SparkSession, collection: str) -> DataFrame:
    """Compact a stored collection's updates into a single load and return its field statistics."""
    store = Collection(spark, collection)
    store.compact()
    return store.index().field_stats


def decode_archive(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    input_format: InputFormat = "files",
) -> DataFrame:
    """Decode a directory of case files with mixed encodings, and quarantine unreadable files.

    With ``input_format="table"``, the input is a table of files. Returns one row per file.
    """
    files = read_input(spark, input_path, "case_archive", input_format)
    parsed = materialize(parsing.parse_files(files))
    rejected = parsing.filter_malformed(parsed).drop("encoding")
    accepted = parsing.with_text_fields(parsing.filter_well_formed(parsed))
    accepted = write_with_quarantine(accepted, rejected, output).withColumn(
        "status", lit("ok")
    )
    results = accepted.unionByName(
        rejected.withColumn("status", lit("rejected")), allowMissingColumns=True
    )
    return results.select("archive_id", "status", "encoding", "name", "sentences")


def index_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the searchable collection from the case files and tagger responses."""
    return build_collection(
        spark,
        table_path(data_dir, "case_files"),
        resolve_output_path(spark, output),
        responses=table_path(data_dir, "tagger_responses"),
        on_error="drop",
        input_format="table",
    )


def index_documents_with_tagger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the searchable collection, tagging the cases with the entity model in ``data_dir``."""
    return build_collection(
        spark,
        table_path(data_dir, "case_files"),
        resolve_output_path(spark, output),
        model=table_path(data_dir, "entity_model"),
        on_error="drop",
        input_format="table",
    )


def delete_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the collection, delete cases matching saved person searches, and report the changes."""
    output = resolve_output_path(spark, output)
    build_enriched_collection(spark, data_dir, output)
    return withdraw_cases(spark, output, table_path(data_dir, "saved_searches"))


def _apply_updates(spark: SparkSession, data_dir: str, collection: Collection) -> None:
    enrich = partial(
        enrich_delivery, responses=read_table(spark, data_dir, "tagger_responses")
    )
    collection.upsert(read_table(spark, data_dir, "case_updates"), enrich)


def upsert_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the collection, upsert the case updates, and report the action taken for each case."""
    collection = build_enriched_collection(spark, data_dir, output)
    existing_ids = collection.cases().select("id", lit(True).alias("existed"))
    _apply_updates(spark, data_dir, collection)
    action = (
        when(col("updated_at").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    merged = collection.versioned_cases().join(existing_ids, "id", "left")
    return merged.select(*CASE_FIELDS, "file_id", action.alias("action"))


def refresh_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the index, apply the case updates, and return the changed postings."""
    collection = build_enriched_collection(spark, data_dir, output)
    old = collection.index().postings
    _apply_updates(spark, data_dir, collection)
    new = collection.index().postings
    updated_ids = (
        collection.versions().filter(col("updated_at").isNotNull()).select("id")
    )
    return diff_postings(
        *[df.join(updated_ids, "id", "left_semi") for df in (old, new)]
    )


def export_documents_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the enriched cases as JSON Lines for loading into a search server."""
    documents = materialize(
        parsing.as_json_documents(read_enriched_cases(spark, data_dir))
    )
    write_lines(documents, col("document"), resolve_output_path(spark, output))
    return documents


def case_file_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Audit every file in the case directory and quarantine the malformed ones."""
    files = read_table(spark, data_dir, "case_files")
    validated = materialize(parsing.validate_files(files))
    write_table(parsing.filter_malformed(validated), resolve_output_path(spark, output))
    return parsing.audit_files(files, validated)


def shred_case_xml(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the names, URLs, catchphrases and sentences of all case files, one element per row."""
    elements = parsing.shred_files(read_table(spark, data_dir, "case_files"))
    return write_table(elements, resolve_output_path(spark, output))


def decode_case_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the archive of raw case files using each file's declared encoding."""
    archive = table_path(data_dir, "case_archive")
    output = resolve_output_path(spark, output)
    return decode_archive(spark, archive, output, input_format="table")


def case_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each distinct version of every case, with its validity period and changes."""
    update_files = parsing.filter_case_files(
        read_table(spark, data_dir, "case_updates")
    )
    updates = parsing.with_text_fields(
        parsing.filter_well_formed(parsing.parse_files(update_files))
    )
    history = version_history(read_clean_cases(spark, data_dir), updates)
    return write_table(history, resolve_output_path(spark, output))


def case_ngram_index(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_count: int = 3
) -> DataFrame:
    """Index the n-grams in case sentences, with their case IDs, to find legal boilerplate."""
    cases = materialize(read_clean_cases(spark, data_dir).select("id", "sentences"))
    entries = build_index_entries(cases, n, min_count, "sentences", "id")
    return entries.withColumnRenamed("sources", "ids")


def catchphrase_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject index: each catchphrase with its most common spelling and case count."""
    return catchphrases.build_label_directory(read_parsed_cases(spark, data_dir))


def catchphrase_best_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching sentence from the same case for each catchphrase."""
    return catchphrases.find_best_sentences(read_parsed_cases(spark, data_dir))


def catchphrase_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = 4,
    min_cases: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of catchphrases across cases."""
    return catchphrases.find_frequent_itemsets(
        read_parsed_cases(spark, data_dir), max_size, min_cases, min_support
    )


def approx_related_cases(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find case pairs with high TF-IDF cosine similarity, such as appeals that quote a judgment."""
    postings = build_postings(read_clean_cases(spark, data_dir), ["sentences"])
    weights = compute_tfidf_weights(materialize(postings.select("id", "term", "tf")))
    return find_cosine_pairs(weights, threshold).toDF("id_a", "id_b", "similarity")

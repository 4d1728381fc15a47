"""Predefined jobs, each applying one operator to the ``documents`` table of a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from lexmill.llm.bpe import Vocabulary, read_vocabulary, round_trip
from lexmill.llm.columns import text_or_empty
from lexmill.llm.exact_dedup import find_exact_duplicates
from lexmill.llm.line_dedup import drop_duplicate_lines
from lexmill.llm.mixing import schedule_mix, temperature_weights
from lexmill.llm.pseudonyms import pseudonymize
from lexmill.llm.quality import score_quality, train_quality_model
from lexmill.llm.secret_scan import DETECTOR_KINDS, OPAQUE_KIND, find_secrets
from lexmill.llm.sharding import assign_shards
from lexmill.llm.simhash import simhash_groups
from lexmill.llm.spotsigs import spotsig_classes
from lexmill.operators.skew import shuffle_join
from lexmill.sources.filesystem import escape_glob, require_existing_path
from lexmill.sources.tables import read_table, table_path

HOLDOUT_MODULUS = 5
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SECRET_CONFIG_KEY = "spark.lexmill.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse the pseudonyms it produces.
DEMO_KEY = "a public key for trial runs"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the 20% held out for model evaluation."""
    labels_path = require_existing_path(spark, table_path(data_dir, "labels"))
    return spark.read.parquet(escape_glob(labels_path)).filter(~_is_held_out())


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load the vocabulary at ``path``, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        path = f"file:{Path(os.environ['TOKENIZER_DIR'], DEFAULT_VOCABULARY).resolve()}"
    return read_vocabulary(spark, path)


def fingerprint_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose spot signatures have a similarity of at least ``threshold``."""
    return spotsig_classes(_read_documents(spark, data_dir), threshold)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which document in it is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels, score every document, and flag the holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    return simhash_groups(_read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying the written shards.

    ``law`` names the balancing strategy. With byte balancing, adding a shard moves every shard
    boundary, so ``grown_shard`` is always null.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty("text"))
    )
    return assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, and the positions of the replacements.

    The key is read from the ``spark.lexmill.pseudonyms.secret`` config. If that is unset, a
    publicly known demo key is used, which provides no privacy protection.
    """
    key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY).encode()
    return pseudonymize(_read_documents(spark, data_dir), key).select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = _read_documents(spark, data_dir)
    return schedule_mix(docs, temperature_weights(docs)).select(
        "doc_id", "source", "block", "release", "deadline", "slot", "position", "in_mix"
    )


def _format_spans(condition: Column) -> Column:
    kind_order = array_position(lit(DETECTOR_KINDS), col("kind"))
    span = struct(
        "start", kind_order, concat_ws(":", "kind", "start", "end").alias("written")
    )
    return array_join(array_sort(collect_list(when(condition, span)))["written"], ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts by kind and verdict, and their spans.

    Each source is treated as an owner, and each of its documents as a repository. ``base_sha256``
    hashes the spans found by pattern matching alone; ``spans`` also includes those found by
    ownership. Every row gets the findings for its own text, even if its id is null or duplicated.
    """
    docs = _read_documents(spark, data_dir)
    kind = col("kind")
    verdict = col("verdict")
    count_filters = {f"n_{name}": kind == name for name in DETECTOR_KINDS}
    count_filters |= {f"n_{name}": verdict == name for name in ("live", "example")}
    span_filters = {
        "base": kind != OPAQUE_KIND,
        "spans": lit(True),
        "live_spans": verdict == "live",
    }
    findings = (
        find_secrets(docs, owner="source", repository="doc_id")
        .groupBy(struct("doc_id", "text_hash", "owner").alias("holder"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ],
            *[
                _format_spans(condition).alias(name)
                for name, condition in span_filters.items()
            ],
        )
    )
    text_hash = xxhash64("text").alias("text_hash")
    owner = col("source").alias("owner")
    keyed_docs = docs.select(
        "doc_id", struct("doc_id", text_hash, owner).alias("holder")
    )
    report = shuffle_join(keyed_docs, findings, ["holder"], "left")
    return report.fillna(
        dict.fromkeys(count_filters, 0) | dict.fromkeys(span_filters, "")
    ).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        sha2("base", 256).alias("base_sha256"),
        "spans",
        "n_opaque",
        "n_live",
        "n_example",
        "live_spans",
    )


def texts_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the runs of lines that occur earlier in the corpus."""
    cleaned = drop_duplicate_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_deleted_lines")


def token_report(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each text, and report its token count and digests of both results."""
    tokenized = round_trip(
        _read_documents(spark, data_dir), load_vocabulary(spark, vocabulary)
    )
    ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

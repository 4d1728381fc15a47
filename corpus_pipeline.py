"""Prepare raw documents for training: filter, deduplicate, mix and encode them as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last return exactly the columns of ``documents``.
Extra columns are ignored regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lexmill.llm.bpe import round_trip
from lexmill.llm.columns import text_or_empty
from lexmill.llm.jobs import load_vocabulary, training_labels
from lexmill.llm.line_dedup import drop_duplicate_lines
from lexmill.llm.mixing import schedule_mix, temperature_weights
from lexmill.llm.ordering import with_stored_position
from lexmill.llm.quality import score_quality, train_quality_model
from lexmill.llm.simhash import drop_near_duplicates
from lexmill.sources.scratch import materialize_step, release
from lexmill.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects.

    Null texts are scored as empty strings, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    docs = docs.select(*COLUMNS)
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return score_quality(docs, model).filter(col("predicted") == 1).select(*COLUMNS)


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept,
    and duplicate rows are cleaned identically.
    """
    is_modified = col("n_deleted_lines") > 0
    return (
        drop_duplicate_lines(docs.select(*COLUMNS))
        .filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate group.

    Duplicate rows share a group, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_length=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their sizes, and sort by mix position.

    Rows beyond a source's weighted share are dropped, at most about a fifth of the input. A null
    source forms its own group, and every row counts as one document regardless of id and text.
    """
    docs = docs.select(*COLUMNS)
    scheduled = schedule_mix(docs, temperature_weights(docs))
    return scheduled.filter("in_mix").orderBy("position").select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``position`` in the stored mix, its token ids and a round-trip check.

    Null and empty texts have no tokens. Long texts are encoded without truncation.
    """
    positioned_docs = with_stored_position(docs.select(*COLUMNS))
    return round_trip(positioned_docs, load_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        "position",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized as Parquet in the shared directory, so losing an executor only
    recomputes part of one stage. A stage's input and intermediate tables are released when it ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs

"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from lexmill.sources.files import read_binary_files, read_log_lines, read_text_lines
from lexmill.sources.filesystem import (
    count_input_files,
    escape_glob,
    require_existing_path,
    get_size_in_bytes,
)

SCHEMAS = {
    "corpus_lines": "line_id bigint, source string, added_at timestamp_ntz, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "request_log": (
        "line_id bigint, log_file string, received_at timestamp_ntz, logged_at timestamp_ntz, "
        "line string"
    ),
    "case_files": "file_id bigint, file_name string, modified_at timestamp_ntz, content string",
    "case_updates": (
        "file_id bigint, file_name string, modified_at timestamp_ntz, received_at timestamp_ntz, "
        "content string"
    ),
    "case_archive": "archive_id bigint, file_name string, raw_bytes binary",
    "tagger_responses": (
        "response_id bigint, file_id bigint, field string, responded_at timestamp_ntz, body string"
    ),
    "gazetteer": "token string, tag string",
    "entity_model": "feature string, value string, tag string, weight int",
    "saved_searches": (
        "search_id bigint, kind string, query_text string, search_fields array<string>"
    ),
}

InputFormat = Literal["files", "table"]

MIN_BYTES_PER_TASK = 128 * 1024
MIN_SPARK_SPLIT_BYTES = 4 * 1024**2


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data using the table's declared schema."""
    location = require_existing_path(spark, path)
    return repartition_if_needed(
        spark.read.schema(SCHEMAS[table_name]).parquet(escape_glob(location))
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_input(
    spark: SparkSession,
    path: str,
    table_name: str,
    input_format: InputFormat,
    recursive: bool = False,
) -> DataFrame:
    """Read a job's input from a directory of raw ``files`` or a Parquet ``table`` of their contents.

    Prefer a table for millions of small files. Files that are read whole use the ``xxhash64`` of
    the file name as their ID. ``recursive`` applies only to text corpora.
    """
    if input_format == "table":
        return read_parquet(spark, path, table_name)
    if input_format != "files":
        raise ValueError(f"input_format must be files or table, not {input_format!r}")
    if table_name == "corpus_lines":
        return read_text_lines(spark, path, recursive)
    if table_name == "request_log":
        return read_log_lines(spark, path)
    id_column = SCHEMAS[table_name].split()[0]
    return read_binary_files(spark, path).withColumn(id_column, xxhash64("file_name"))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet input whose layout would leave at least half of the cores idle.

    This happens with a few files that have few row groups, as row groups cannot be split
    regardless of their size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_size_in_bytes(df)
    n_splits = count_input_files(df)
    target_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    if (
        2 * n_splits <= target_partitions
        and size_bytes >= cores * MIN_SPARK_SPLIT_BYTES
    ):
        n_splits = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if 0 < 2 * n_splits <= target_partitions
        else df
    )

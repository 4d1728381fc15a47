"""Individual stages of the three main jobs, for inspecting or reusing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmill.functions.case_fields import (
    ENTITY_FIELDS,
    EXPORT_FIELDS,
    TAGGED_FIELDS,
    document_id,
    format_entity_list,
)
from lexmill.functions.sizes import format_bytes
from lexmill.operators.cases import parsing
from lexmill.operators.corpus import ngrams
from lexmill.operators.entities.gazetteer import tag_from_gazetteer
from lexmill.operators.entities.lists import filter_entity_tokens
from lexmill.operators.logs import requests
from lexmill.operators.logs.statistics import REPORT_COLUMNS, compute_statistics
from lexmill.operators.search.index import analyze
from lexmill.plans import cases, corpus, inputs, payloads
from lexmill.sources.scratch import resolve_output_path
from lexmill.sources.tables import read_table


def tokenized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line of the corpus."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return ngrams.tokenize_lines(lines.select("line_id", "source", "text"))


def lines_with_ngrams(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the tokenized lines with at least ``n`` tokens."""
    return ngrams.filter_by_min_tokens(tokenized_lines(spark, data_dir), n)


def ngram_occurrences(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Explode each line into n-grams with their start positions."""
    return ngrams.explode_ngrams(tokenized_lines(spark, data_dir), n)


def ngram_frequencies(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Count the occurrences of each n-gram."""
    return ngrams.count_ngrams(ngram_occurrences(spark, data_dir, n=n))


def frequent_ngrams(
    spark: SparkSession, data_dir: str, *, n: int = 3, min_count: int = 3
) -> DataFrame:
    """Return the n-grams that occur at least ``min_count`` times."""
    return ngrams.frequent(ngram_frequencies(spark, data_dir, n=n), min_count)


def ngram_sources(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """List the source files that contain each n-gram."""
    return ngrams.build_index_entries(
        read_table(spark, data_dir, "corpus_lines"), n
    ).drop("freq")


def sorted_ngram_entries(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the n-gram index entries sorted in code point order."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return ngrams.build_index_entries(lines, n, min_count).orderBy("ngram")


def written_ngram_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the n-gram index as text files and read the lines back."""
    output = resolve_output_path(spark, output)
    corpus.ngram_index(spark, data_dir, output=output)
    return spark.read.text(output).toDF("line")


def log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw base URL and payload size fields from each log line."""
    fields = requests.split_fields(read_table(spark, data_dir, "request_log"))
    return fields.select("line_id", "base_url", "payload")


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's raw payload size and its value in bytes (null if invalid)."""
    parsed = requests.parse_lines(read_table(spark, data_dir, "request_log"))
    return parsed.select("line_id", "payload", "bytes")


def _compute_url_statistics(
    spark: SparkSession, data_dir: str, *figures: str
) -> DataFrame:
    """Compute the selected statistics per URL. Catalyst prunes the unused aggregates."""
    statistics = compute_statistics(
        inputs.read_valid_requests(spark, data_dir), "base_url"
    )
    return statistics.select("base_url", *figures)


def smallest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum payload size per URL."""
    return _compute_url_statistics(spark, data_dir, "min_bytes")


def largest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum payload size per URL."""
    return _compute_url_statistics(spark, data_dir, "max_bytes")


def payload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total payload bytes per URL."""
    return _compute_url_statistics(spark, data_dir, "total_bytes")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per URL."""
    return _compute_url_statistics(spark, data_dir, "n_lines")


def payload_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payload size per URL, truncated toward zero."""
    return _compute_url_statistics(spark, data_dir, "mean_bytes")


def payload_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's payload size variance about its truncated mean."""
    return _compute_url_statistics(spark, data_dir, "variance")


def payloads_by_method(
    spark: SparkSession, data_dir: str, *, left: str = "GET", right: str = "POST"
) -> DataFrame:
    """Join the statistics of two HTTP methods, returning one row per URL that serves both."""
    statistics = compute_statistics(
        inputs.read_valid_requests(spark, data_dir), "base_url", "method"
    )
    method_dfs = [
        statistics.filter(col("method") == method).select(
            "base_url",
            *[col(name).alias(f"{method.lower()}_{name}") for name in REPORT_COLUMNS],
        )
        for method in (left, right)
    ]
    return method_dfs[0].join(method_dfs[1], "base_url")


def sorted_payload_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload report statistics sorted by URL in code point order."""
    return _compute_url_statistics(spark, data_dir, *REPORT_COLUMNS).orderBy("base_url")


def formatted_payload_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payload report statistic with its unit suffix."""
    statistics = _compute_url_statistics(spark, data_dir, *REPORT_COLUMNS)
    return statistics.withColumns(
        {name: format_bytes(col(name)) for name in REPORT_COLUMNS}
    )


def written_payload_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the payload report as text files and read the lines back."""
    output = resolve_output_path(spark, output)
    payloads.payload_stats(spark, data_dir, output=output)
    return spark.read.text(output).toDF("line")


def case_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files whose names identify them as case files."""
    files = parsing.filter_case_files(read_table(spark, data_dir, "case_files"))
    return files.select("file_id", "file_name")


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's document ID from its name."""
    files = read_table(spark, data_dir, "case_files")
    return files.select(
        "file_id", "file_name", document_id(col("file_name")).alias("id")
    )


def raw_case_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed case file into arrays of names, URLs, catchphrases and sentences."""
    files = parsing.filter_case_files(read_table(spark, data_dir, "case_files"))
    return parsing.filter_well_formed(parsing.parse_files(files)).select(
        "file_id", "parts.*"
    )


def cleaned_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each case into sentences with control characters removed."""
    parsed = inputs.read_parsed_cases(spark, data_dir)
    return parsing.explode_cleaned_elements(parsed.select("id", "parts"), "sentence")


def catchphrase_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's concatenated catchphrases, as used for tagging and indexing."""
    return inputs.read_clean_cases(spark, data_dir).select("id", "catchphrases")


def sentence_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's concatenated sentences, as used for tagging and indexing."""
    return inputs.read_clean_cases(spark, data_dir).select("id", "sentences")


def gazetteer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and tag gazetteer matches in each case's catchphrases and sentences."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    return tag_from_gazetteer(inputs.read_clean_cases(spark, data_dir), gazetteer_df)


def entity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens tagged as persons, locations or organizations."""
    return filter_entity_tokens(inputs.read_tagged_tokens(spark, data_dir))


def file_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entities across each file's catchphrases and sentences."""
    tokens = entity_tokens(spark, data_dir).filter(col("field").isin(*TAGGED_FIELDS))
    return tokens.select("file_id", "kind", "token").distinct()


def entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each case's distinct persons, locations and organizations."""
    return inputs.read_enriched_cases(spark, data_dir).select("id", *ENTITY_FIELDS)


def formatted_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each case's entity lists as ``[a,b]`` strings."""
    entities = entity_lists(spark, data_dir)
    return entities.withColumns(
        {field: format_entity_list(field) for field in ENTITY_FIELDS}
    )


def analyzed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze all eight fields of each case into index terms."""
    return analyze(inputs.read_enriched_cases(spark, data_dir))


def untagged_collection(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite a collection with the cleaned cases so they are searchable before tagging."""
    return inputs.untagged_collection(spark, data_dir, output).cases()


def written_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the cases as JSON Lines and read them back."""
    output = resolve_output_path(spark, output)
    cases.export_documents_json(spark, data_dir, output=output)
    return spark.read.schema(
        ", ".join(f"{field} string" for field in EXPORT_FIELDS)
    ).json(output)

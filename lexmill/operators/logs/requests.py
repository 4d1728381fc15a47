"""From raw log lines, ``base URL,endpoint,method,size``, to typed requests.

A line splits at every comma. Nothing is trimmed, quotes mean nothing, further fields are ignored,
and the base URL is an opaque key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    split,
    substring_index,
    to_date,
    when,
)

from lexmill.functions.arrays import select_once
from lexmill.functions.sizes import is_size, size_in_bytes
from lexmill.operators.validation import OnError, validate_rows

FIELDS = ("base_url", "endpoint", "method", "payload")
TYPED_COLUMNS = ("line_id", "logged_at", "base_url", "endpoint", "method", "bytes")


def split_fields(raw_logs: DataFrame) -> DataFrame:
    """Split each ``line`` into the ``FIELDS`` columns. Missing fields are null."""
    with_fields = raw_logs.select(
        "*", select_once(_fields=split("line", ",", len(FIELDS) + 1))
    )
    field_columns = [get("_fields", i).alias(name) for i, name in enumerate(FIELDS)]
    return with_fields.select(*raw_logs.columns, *field_columns)


def parse_lines(raw_logs: DataFrame) -> DataFrame:
    """Add the parsed fields, ``bytes`` and a ``status`` that identifies any parse failure."""
    status = (
        when(col("bytes").isNotNull(), "valid")
        .when(coalesce("line", lit("")) == "", "empty")
        .when(col("payload").isNull(), "short")
        .when(is_size(col("payload")), "overflow")
        .otherwise("bad_size")
    )
    with_bytes = split_fields(raw_logs).select(
        "*", select_once(bytes=size_in_bytes(col("payload")))
    )
    return with_bytes.withColumn("status", status)


def is_valid_request() -> Column:
    """Return whether a parsed line is a valid request."""
    return col("bytes").isNotNull()


def parse_valid_requests(raw_logs: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse log lines and return those with a valid size, handling the rest per ``on_error``."""
    error_message = format_string("bad log line (%s): %s", "status", "line")
    valid_requests = validate_rows(
        parse_lines(raw_logs), is_valid_request(), error_message, on_error
    )
    return valid_requests.drop("line", "payload", "status")


def parse_for_routing(raw_logs: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, but keep raw text only for invalid lines to reduce storage."""
    parsed = parse_lines(raw_logs).drop("payload")
    return parsed.withColumn("line", when(~is_valid_request(), col("line")))


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection ``reason``."""
    return (
        parsed.filter(~is_valid_request())
        .drop(*FIELDS, "bytes")
        .withColumnRenamed("status", "reason")
    )


def endpoint_path() -> Column:
    """Return the request endpoint without its query string."""
    return substring_index("endpoint", "?", 1).alias("endpoint")


def logged_day() -> Column:
    """Return the request date as ``day``."""
    return to_date("logged_at").alias("day")


def audit_log_lines(raw_logs: DataFrame) -> DataFrame:
    """Report the row count, duplicate count and first line id per log file and status."""
    line_counts = parse_lines(raw_logs).groupBy("log_file", "status", "line_id").count()
    return line_counts.groupBy("log_file", "status").agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("count") - 1).alias("n_repeats"),
        F.min("line_id").alias("first_line_id"),
    )

"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

# Matches any non-ASCII character that Unicode lowercasing might change.
MAYBE_CASED_PATTERN = r"[^\p{ASCII}\p{Ll}\p{Lo}\p{P}\p{Z}]"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the faster ``lower`` where it gives the same result."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii | ~text.rlike(MAYBE_CASED_PATTERN), lower(text)).otherwise(
        translated
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build a join and sort key for documents whose ids may be null or duplicated.

    The key sorts by id, nulls last, and then by a hash of the text.
    """
    return struct(
        col(doc_id).isNull().alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array from a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where a double would lose precision."""
    return call_function("div", dividend, lit(divisor))

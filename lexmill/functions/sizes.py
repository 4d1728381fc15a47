"""Parse, format and bucket payload sizes such as ``512B``, ``12KB`` and ``3MB``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    rtrim,
    try_multiply,
    when,
)

SIZE_PATTERN = r"\A[+-]?[0-9]+[KM]?B\z"

# Bytes per unit.
KB = 1024
MB = 1024 * 1024


def is_size(text: Column) -> Column:
    """Check whether a string is exactly an optional sign, ASCII digits and an uppercase unit."""
    return text.rlike(SIZE_PATTERN)


def size_in_bytes(text: Column) -> Column:
    """Parse a size string into a ``bigint`` byte count; null if it is invalid or overflows."""
    multiplier = (
        when(text.endswith("KB"), KB).when(text.endswith("MB"), MB).otherwise(1)
    )
    amount = rtrim(text, lit("KMB")).try_cast("bigint")
    return when(is_size(text), try_multiply(amount, multiplier))


def format_bytes(n_bytes: Column) -> Column:
    """Format a byte count as an integer with a ``B`` suffix."""
    return concat(n_bytes.cast("string"), lit("B"))


def size_bucket(n_bytes: Column) -> Column:
    """Round ``n_bytes`` down to a power of two, or return 0 if it is not positive."""
    highest_bit = length(F.bin(n_bytes)) - 1
    power = call_function("shiftleft", lit(1).cast("bigint"), highest_bit)
    return when(n_bytes > 0, power).otherwise(0)

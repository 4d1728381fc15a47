"""Exact integer mean and variance of byte counts, computed from mergeable aggregates.

The mean is ``sum / count`` truncated toward zero. The variance is the mean squared deviation from
that truncated mean, also truncated: sizes 1, 1 and 3 have mean 1 and variance 1, where ``var_pop``
gives 0.89. Both are derived from a fixed set of sums per group, the *moments*, so groups of any
size are aggregated map-side and stored aggregates can be merged later.

The square of one ``bigint`` fills a ``decimal(38,0)``, so a plain sum of squares could overflow.
Each value is therefore split into limbs as ``high * LIMB_BASE + low``, and the three limb products
are summed separately.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_subtract,
    when,
)

WIDE_DECIMAL = "decimal(38,0)"
LIMB_BASE = 2**32

_MERGE_FUNCTIONS = {
    "n_lines": F.sum,
    "total_bytes": F.sum,
    "min_bytes": F.min,
    "max_bytes": F.max,
    "high_high": F.sum,
    "high_low": F.sum,
    "low_low": F.sum,
}
MOMENT_COLUMNS = tuple(_MERGE_FUNCTIONS)


def exact_sum(value: Column) -> Column:
    """Sum ``bigint`` values as a ``decimal(38,0)`` to avoid overflow."""
    return F.sum(value.cast(WIDE_DECIMAL))


def moment_aggregates(value: Column) -> list[Column]:
    """Return the aggregate expressions for ``MOMENT_COLUMNS``."""
    high = call_function("div", value, lit(LIMB_BASE)).cast("decimal(14,0)")
    low = (value % LIMB_BASE).cast("decimal(14,0)")
    return [
        F.count(value).alias("n_lines"),
        exact_sum(value).alias("total_bytes"),
        F.min(value).alias("min_bytes"),
        F.max(value).alias("max_bytes"),
        F.sum(high * high).alias("high_high"),
        F.sum(high * low).alias("high_low"),
        F.sum(low * low).alias("low_low"),
    ]


def merge_moments(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregates that merge rows of moments, over a group or over a ``window``."""
    merged = {name: merge(name) for name, merge in _MERGE_FUNCTIONS.items()}
    return [
        (value if window is None else value.over(window)).alias(name)
        for name, value in merged.items()
    ]


def _floor_divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    # Decimal ``div`` wraps at 64 bits and ``/`` is inexact, so only exact multiples are divided.
    remainder = pmod(dividend, divisor)
    return ((dividend - remainder) / divisor).cast(WIDE_DECIMAL), remainder


def truncated_mean() -> Column:
    """Compute the truncated mean from the moment columns, as a ``bigint``."""
    return call_function("div", col("total_bytes"), col("n_lines"))


def truncated_variance() -> Column:
    """Compute the truncated variance from the moment columns, as a ``decimal(38,0)``.

    With ``sum = n * mean + remainder``, the variance is
    ``floor((sum_of_squares - 2 * mean * remainder) / n) - mean**2``. If all sizes fit in the low
    limb, this takes one division. Otherwise it uses long division limb by limb, so that the full
    sum of squares is never computed.
    """
    count = col("n_lines").cast("decimal(19,0)")
    total = col("total_bytes")
    mean = truncated_mean().cast("decimal(19,0)")
    remainder = total % count
    fits_low_limb = (col("min_bytes") >= 0) & (col("max_bytes") < LIMB_BASE)
    single_limb = call_function(
        "div", col("low_low") - mean * (total + remainder), count
    )

    high, carry = _floor_divmod(col("high_high"), count)
    middle, carry = _floor_divmod(carry * LIMB_BASE + 2 * col("high_low"), count)
    low, _ = _floor_divmod(
        carry * LIMB_BASE + col("low_low") - 2 * mean * remainder, count
    )
    multi_limb = (high * LIMB_BASE + middle) * LIMB_BASE + low - mean * mean
    return when(fits_low_limb, single_limb).otherwise(multi_limb).cast(WIDE_DECIMAL)


def mean_and_variance() -> list[Column]:
    """Return ``mean_bytes`` and ``variance``, computed from the moment columns."""
    return [
        truncated_mean().alias("mean_bytes"),
        truncated_variance().alias("variance"),
    ]


def is_outlier(value: Column, mean: Column, variance: Column, sigmas: int) -> Column:
    """Check whether ``(value - mean)**2 > sigmas**2 * variance``, without rounding error.

    Floating point is used except near the threshold. There, both sides are divided by
    ``sigmas**2`` so that they fit in a decimal and can be compared exactly.
    """
    deviation = coalesce(try_subtract(value, mean), value.cast("double") - mean)
    squared_deviation = deviation * deviation
    threshold = variance.cast("double") * sigmas**2

    quot, rem = _floor_divmod(F.abs(value.cast("decimal(20,0)") - mean), lit(sigmas))
    carry, _ = _floor_divmod(
        (2 * sigmas * quot + rem) * rem + sigmas**2 - 1, lit(sigmas**2)
    )
    is_close = F.abs(squared_deviation - threshold) < 1e-9 * threshold
    return when(is_close, quot * quot + carry > variance).otherwise(
        squared_deviation > threshold
    )

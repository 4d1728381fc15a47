"""Argument validation, and row validation that either fails on or drops invalid rows."""

from __future__ import annotations

from collections.abc import Collection
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import raise_error, when

OnError = Literal["fail", "drop"]


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def validate_rows(
    df: DataFrame, is_valid: Column, error_msg: Column, on_error: OnError
) -> DataFrame:
    """Return the valid rows. Invalid rows are dropped or fail the job with ``error_msg``."""
    require_choice("on_error", on_error, get_args(OnError))
    if on_error == "drop":
        return df.filter(is_valid)
    return df.filter(when(is_valid, True).otherwise(raise_error(error_msg)))

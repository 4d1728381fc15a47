"""Helpers for row-level array, generator and hash expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    inline,
    lit,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)


def index_range(count: Column) -> Column:
    """Return ``[0, ..., count - 1]``; empty if ``count < 1``, where ``sequence`` would descend."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def indexes_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based array indexes that satisfy ``predicate``."""
    return F.filter(index_range(size(items)), predicate)


def select_once(**columns: Column) -> Column:
    """Select named expressions so that each is evaluated only once per row.

    Catalyst inlines an expression into every filter on its result. That is fine for cheap ones,
    but would run a parser several times. This single-row generator acts as an optimization barrier.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def explode_labelled(values: Mapping[str, Column]) -> Column:
    """Unpivot a mapping of columns into one ``(label, value)`` row per entry."""
    stack_args = [arg for label, value in values.items() for arg in (lit(label), value)]
    return stack(lit(len(values)), *stack_args)


def explode_both_directions(a: str, b: str) -> Column:
    """Generate the two rows ``(a, b)`` and ``(b, a)``."""
    return stack(lit(2), a, b, b, a)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to serve as a key across trillions of values."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )

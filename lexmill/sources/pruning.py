"""Pushdown filters that let a scan skip rows that a subsequent join would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Maximum number of values pushed down as an IN list; larger sets use a min/max range filter.
PUSHED_VALUES = 2000


def prune_by_values(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Filter ``df`` to a superset of the rows whose ``column`` value appears in ``wanted``.

    ``wanted`` should be a materialized table. If the files of ``df`` are sorted by ``column``, the
    scan reads only the row groups that could contain a match.
    """
    distinct_values = wanted.select(column).distinct().take(PUSHED_VALUES + 1)
    if len(distinct_values) <= PUSHED_VALUES:
        return df.filter(col(column).isin([value for (value,) in distinct_values]))
    return df.filter(
        col(column).between(*wanted.agg(F.min(column), F.max(column)).first())
    )

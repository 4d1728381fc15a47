"""Utilities for global ordering that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_set,
    from_json,
    get,
    lit,
    size,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from lexmill.llm.columns import int_array_literal, unique_column_name
from lexmill.operators.ranking import add_running_totals
from lexmill.operators.skew import fits_broadcast
from lexmill.sources.scratch import materialize


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exclusive_prefix_sum(totals: Mapping[int, int], index: Column) -> Column:
    """Return the sum of all ``totals`` whose 0-based key is less than ``index``."""
    values = (totals.get(i, 0) for i in range(max(totals, default=0)))
    return get(int_array_literal(accumulate(values, initial=0)), index.cast("int"))


class RangePartitioner:
    """Split a key into one range per shuffle partition, with roughly equal row counts.

    Spark resamples range bounds on every sort. These bounds are computed once, so each row maps to
    the same range across multiple passes and task retries. The key must not be null, but a struct
    with null fields is allowed.
    """

    def __init__(self, df: DataFrame, key: Column):
        keys = df.select(key.alias("key"))
        lower_bounds = (
            keys.repartitionByRange(get_shuffle_partitions(df), "key")
            .groupBy(spark_partition_id())
            .agg(F.min("key").alias("key"))
            .agg(array_sort(collect_set("key")).alias("starts"))
        )
        bounds_json, n_ranges = lower_bounds.select(
            to_json("starts"), size("starts")
        ).first()
        self.count = max(n_ranges, 1)
        self._starts = from_json(
            lit(bounds_json), ArrayType(keys.schema["key"].dataType)
        )

    def start(self, index: Column) -> Column:
        """Return the inclusive lower bound of the range at ``index``."""
        return get(self._starts, index)

    def number(self, key: Column) -> Column:
        """Return the 0-based index of the range containing ``key``, using binary search."""
        steps = lit([1 << power for power in reversed(range(self.count.bit_length()))])
        return aggregate(
            steps,
            lit(0),
            lambda index, step: index
            + when(self.start(index + step) <= key, step).otherwise(0),
        )


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``position``, each row's 0-based index in its Parquet table, with files sorted by name.

    Spark reads files in arbitrary order, so this lets downstream jobs recover a table's sort order.
    The position is null if ``df`` is not read directly from Parquet files.
    """
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "before")
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.withColumns(
            {file_col: metadata["file_path"], "position": metadata["row_index"]}
        )
    except AnalysisException:
        return df.withColumn("position", lit(None).cast("bigint"))
    running_counts = add_running_totals(
        indexed.groupBy(file_col).count(), [], [file_col], {"end": col("count")}
    )
    offsets = materialize(
        running_counts.select(file_col, (col("end") - col("count")).alias(offset_col))
    )
    joined = indexed.join(
        broadcast(offsets) if fits_broadcast(offsets) else offsets, file_col
    )
    return joined.withColumn("position", col(offset_col) + col("position")).drop(
        file_col, offset_col
    )

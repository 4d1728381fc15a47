"""Ranks and running totals for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from lexmill.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows for
    a hot key.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1).drop("rank")


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_of_group``.

    A plain window would sort a whole group, or the whole table, in one task. Instead, rows are
    range-partitioned evenly. Each partition is summed independently and then offset by the totals
    of the preceding partitions; a group has at most one such subtotal per shuffle partition.
    Group keys must not be null, and ``order_by`` must not have ties.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_all": lit(0)})
    )
    group_keys = list(group_by) or ["_all"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *group_keys,
            "_range",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_of_group")
                for name in amounts
            ],
        )
    )

    running_window = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (
            F.sum(amount).over(running_window) + coalesce(f"_before_{name}", lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(offsets, [*group_keys, "_range"]).select(
        *df.columns, *running_totals, *[f"{name}_of_group" for name in amounts]
    )

"""Split a corpus into contiguous, size-balanced shards using global prefix sums.

Rows are range-partitioned on the sort key. Per-range totals, one row per shuffle partition, give
each range's starting offset; a running sum within the range then gives each document's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, row_number, struct, xxhash64

from lexmill.llm.columns import integer_divide, unique_column_name, text_or_empty
from lexmill.llm.ordering import RangePartitioner, exclusive_prefix_sum
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize, release
from lexmill.sources.sinks import write_table


def _shard_for_offset(
    offset: Column, size: Column, total_bytes: int, n_shards: int
) -> Column:
    doubled_midpoint = (2 * offset + size).cast("decimal(20,0)")
    return integer_divide(doubled_midpoint * n_shards, max(2 * total_bytes, 1)).cast(
        "int"
    )


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``size``, corpus ``byte_offset``, ``shard`` and ``slot`` (0-based index in the shard).

    A document's size is its UTF-8 length plus one separator byte, so null and empty texts count 1.
    The corpus is split into equal byte ranges, and each document goes to the shard containing its
    midpoint. A shard deviates from the target size by at most the size of the longest document,
    and may be empty next to a very long document.

    Null keys sort first. Ties are broken by size and text hash, which spreads a hot key across
    tasks, and duplicate rows each get their own slot. To keep identical texts adjacent, order by a
    digest. Empty input produces empty output.
    """
    require_positive(n_shards=n_shards)
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_docs = docs.withColumn(
        key_col,
        struct(
            col(order_by).alias("value"),
            (octet_length(text_or_empty(text_col)).cast("bigint") + 1).alias("size"),
            xxhash64(text_col).alias("text_hash"),
        ),
    )
    sort_keys = materialize(keyed_docs.select(key_col))
    size = col(key_col)["size"]
    partitioner = RangePartitioner(sort_keys, col(key_col))
    range_totals = (
        sort_keys.groupBy(partitioner.number(col(key_col)))
        .agg(F.sum(size), F.count("*"))
        .collect()
    )
    bytes_per_range = {range_id: total for range_id, total, _ in range_totals}
    rows_per_range = {range_id: count for range_id, _, count in range_totals}

    range_window = (
        Window.partitionBy(range_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        exclusive_prefix_sum(bytes_per_range, col(range_col))
        + F.sum(size).over(range_window)
        - size
    )
    row_index = (
        exclusive_prefix_sum(rows_per_range, col(range_col))
        + row_number().over(range_window)
        - 1
    )
    shard = _shard_for_offset(offset, size, sum(bytes_per_range.values()), n_shards)

    def with_shard_columns(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn(
            range_col, partitioner.number(col(key_col))
        ).repartitionById(partitioner.count, range_col)
        return partitioned.withColumns(
            {"size": size, "byte_offset": offset, "shard": shard, "slot": row_index}
        )

    rows_per_shard = dict(
        with_shard_columns(sort_keys).groupBy("shard").count().collect()
    )
    release(sort_keys)
    slot = col("slot") - exclusive_prefix_sum(rows_per_shard, col("shard"))
    return (
        with_shard_columns(keyed_docs).withColumn("slot", slot).drop(key_col, range_col)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    order_by: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write a new table partitioned by shard. Within a shard, file name order is slot order."""
    shards = assign_shards(docs, n_shards, order_by, text_col)
    return write_table(shards.sortWithinPartitions("shard", "slot"), path, ["shard"])

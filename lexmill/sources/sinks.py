"""Writers for batch output.

Output is written to a hidden staging path, renamed, and only then marked with ``_SUCCESS``. An
interrupted run leaves no output that looks complete, and existing directories are never modified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from lexmill.sources.filesystem import escape_glob, require_new_path


@contextmanager
def _atomic_output(spark: SparkSession, path: str) -> Iterator[str]:
    target = require_new_path(spark, path)
    staging_path = target.parent / f".{target.name}.{uuid4().hex[:12]}.partial"
    yield str(staging_path)
    staging_path.rename_to(target)
    (target / "_SUCCESS").write_text("")


def _writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def write_lines(
    df: DataFrame, line: Column, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write one UTF-8 line per row. With ``order_by``, rows are sorted across files in name order."""
    output_df = df.orderBy(*order_by) if order_by else df
    with _atomic_output(df.sparkSession, path) as staging_path:
        _writer_without_success_marker(output_df.select(line)).text(staging_path)


def rebalance_by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by a partition column to reduce small files and split skewed partitions."""
    return df.hint("rebalance", column)


def save_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet without repartitioning, failing if ``path`` already exists."""
    _writer_without_success_marker(df).partitionBy(*partition_by).parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return stored_df.select(
        *["`" + name.replace("`", "``") + "`" for name in df.columns]
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    with _atomic_output(df.sparkSession, path) as staging_path:
        save_parquet(df, staging_path, partition_by)
    return read_back(df, path)


def write_with_quarantine(
    accepted: DataFrame,
    rejected: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically write the ``accepted`` and ``quarantine`` tables and return the accepted table."""
    with _atomic_output(accepted.sparkSession, path) as staging_path:
        save_parquet(accepted, f"{staging_path}/accepted", partition_by)
        save_parquet(rejected, f"{staging_path}/quarantine")
    return read_back(accepted, f"{path}/accepted")

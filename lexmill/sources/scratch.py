"""Intermediate tables, stored in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs and has a
known size, so Spark can choose between broadcast and shuffle joins using accurate statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.filesystem import TemporaryFolder
from lexmill.sources.sinks import read_back, save_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexmill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(
            spark, f"{root}/lexmill-{uuid4().hex}"
        )
        _application_folders[key].remove_at_exit()
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str = "step") -> str:
    """Return a unique scratch path that is cleaned up when the current scope or application ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid4().hex[:12]}"


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return new_scratch_path(spark, "output") if output is None else str(output)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Required for each micro-batch."""
    folder = TemporaryFolder(spark, new_scratch_path(spark, "scope"))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _store(df: DataFrame, path: str) -> DataFrame:
    folder = TemporaryFolder(df.sparkSession, path)
    save_parquet(df, f"{folder}/rows")
    materialized_df = read_back(df, f"{folder}/rows")
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _store(df, new_scratch_path(df.sparkSession))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(step(), path)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for table in tables:
        if table in _table_folders:
            _table_folders.pop(table).remove()

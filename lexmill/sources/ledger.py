"""Parquet tables with atomic multi-table commits, one per load.

A load writes new ``<table>/load=<number>-<attempt>`` directories, then commits a small manifest
listing the active directories. Readers use the latest manifest, so a partial load is invisible
and can be retried, and a committed load is not applied twice. Data is never overwritten or
deleted. Supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lexmill.sources.filesystem import Location, escape_glob
from lexmill.sources.sinks import read_back, save_parquet

LOAD_COLUMN = "load"
LOAD_FOLDER_GLOB = f"{LOAD_COLUMN}={'[0-9]' * 10}-{'[0-9a-f]' * 8}"
TOMBSTONE_SUFFIX = "_retired"

# A caller-supplied name, or the monotonically increasing batch ID of the source stream.
LoadId = str | int


@dataclass(frozen=True)
class TableLayout:
    """A table's merge semantics and physical file layout.

    Without ``keys``, loads append. With ``keys``, a row is superseded when a later load writes the
    same key to this table or, if set, to the parent table ``owner``. For example, updating a case
    invalidates its old postings.
    """

    keys: Sequence[str] = ()
    owner: str | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


@dataclass
class Manifest:
    """Snapshot metadata for a commit: the tables, their active directories and the applied loads."""

    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    layouts: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)
    last_batch: int = -1


class LoadTransaction:
    """The writes of a single load, visible to readers only after it commits."""

    def __init__(self, root: str, manifest: Manifest):
        self._root = root
        self._manifest = manifest
        self._folder = f"{manifest.number:010d}-{uuid4().hex[:8]}"

    def write(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Append ``df`` to a table without a shuffle and read back the written rows."""
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        path = f"{self._root}/{table}/{LOAD_COLUMN}={self._folder}"
        save_parquet(df, path, layout.partition_by)
        self._manifest.folders.setdefault(table, []).append(self._folder)
        self._manifest.schemas[table] = df.schema.jsonValue()
        self._manifest.layouts[table] = asdict(layout)
        return read_back(df, path)

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        n_retained: int = 0,
    ) -> DataFrame:
        """Replace all but the first ``n_retained`` loads of a table with ``df``."""
        self._manifest.folders[table] = self._manifest.folders.get(table, [])[
            :n_retained
        ]
        return self.write(table, df, layout)


class Ledger:
    """A directory of tables and the commit log of their loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._manifests = Location(spark, f"{root}/_manifests")

    def _manifest(self) -> Manifest:
        latest = self._manifests.last_match("*.json")
        return Manifest(**json.loads(latest.read_text())) if latest else Manifest()

    def version(self) -> int:
        """Return the total number of committed loads."""
        return self._manifest().number

    def has_applied(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""
        manifest = self._manifest()
        if isinstance(load_id, int):
            return load_id <= manifest.last_batch
        return load_id in manifest.applied

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the latest manifest."""
        return table in self._manifest().folders

    @contextmanager
    def load(
        self, load_id: LoadId | None = None, afresh: bool = False
    ) -> Iterator[LoadTransaction]:
        """Open a transaction that commits its writes atomically if the block succeeds.

        With ``afresh``, the load is a full refresh that replaces all previous tables and loads.
        """
        manifest = Manifest(self.version()) if afresh else self._manifest()
        manifest.number += 1
        yield LoadTransaction(self.root, manifest)
        if isinstance(load_id, int):
            manifest.last_batch = load_id
        elif load_id is not None:
            manifest.applied.append(load_id)
        staging_path = self._manifests / f"{uuid4().hex}.draft"
        staging_path.write_text(json.dumps(asdict(manifest)))
        staging_path.rename_to(self._manifests / f"{manifest.number:010d}.json")

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later loads do not affect the result."""
        return self._in_force(self._manifest(), table).drop(LOAD_COLUMN)

    def fold_recent(self) -> None:
        """Compact each table's recent loads into one to limit a stream's active directories.

        The first load is never compacted. An earlier compaction is included only once it is
        followed by as many loads as it covers, so a row is rewritten a logarithmic number of times.
        """
        manifest = self._manifest()
        next_version = manifest.number + 1
        with self.load() as txn:
            for table, folders in manifest.folders.items():
                versions = [int(folder.split("-")[0]) for folder in folders]
                start = len(folders) - 1
                while (
                    start > 1
                    and versions[start - 1] - versions[start - 2]
                    <= next_version - versions[start - 1]
                ):
                    start -= 1
                if start < len(folders) - 1:
                    recent_df = self._in_force(manifest, table).filter(
                        col(LOAD_COLUMN) >= folders[start]
                    )
                    txn.replace(
                        table,
                        recent_df.drop(LOAD_COLUMN),
                        TableLayout(**manifest.layouts[table]),
                        start,
                    )

    def retire_unused(self, *tables: str) -> None:
        """Move the replaced or uncommitted loads of the given tables to ``_retired``.

        Only active loads remain in each table's directory. Retired data is left for its owner to
        manage. Readers that started before those loads were replaced must restart.
        """
        active_folders = self._manifest().folders
        for table in tables:
            active_names = {
                f"{LOAD_COLUMN}={folder}" for folder in active_folders.get(table, [])
            }
            archive_dir = Location(
                self.spark, f"{self.root}/{TOMBSTONE_SUFFIX}/{table}"
            )
            for folder in Location(self.spark, f"{self.root}/{table}").matches(
                LOAD_FOLDER_GLOB
            ):
                if folder.name not in active_names:
                    archive_dir.make_folder()
                    folder.rename_to(archive_dir / folder.name)

    def _written(self, manifest: Manifest, table: str) -> DataFrame:
        if table not in manifest.folders:
            raise FileNotFoundError(f"{self.root} holds no table {table!r}")
        base_path = f"{self.root}/{table}"
        schema = StructType.fromJson(manifest.schemas[table]).add(LOAD_COLUMN, "string")
        paths = [
            escape_glob(f"{base_path}/{LOAD_COLUMN}={folder}")
            for folder in manifest.folders[table]
        ]
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return df.select(*schema.names)

    def _in_force(self, manifest: Manifest, table: str) -> DataFrame:
        """Read a table, excluding superseded rows (merge-on-read).

        Only keys from loads after the first are aggregated; the base load is just filtered.
        """
        df = self._written(manifest, table)
        layout = TableLayout(**manifest.layouts[table])
        owner = layout.owner or table
        base_load, *incremental_loads = manifest.folders[owner]
        if not layout.keys or not incremental_loads:
            return df
        updated_keys = (
            self._written(manifest, owner)
            .filter(col(LOAD_COLUMN) > base_load)
            .groupBy(*[col(key).alias(f"_new_{key}") for key in layout.keys])
            .agg(F.max(LOAD_COLUMN).alias("_new_load"))
        )
        key_conditions = [
            col(key).eqNullSafe(col(f"_new_{key}")) for key in layout.keys
        ]
        return df.join(
            updated_keys,
            [*key_conditions, col(LOAD_COLUMN) < col("_new_load")],
            "left_anti",
        )

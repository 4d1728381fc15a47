"""File system utilities for operations other than DataFrame reads and writes.

These use the Hadoop FileSystem API, so they work on any file system that Spark can write to.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: object) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(path))


class Location:
    """A path to a file or directory on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def _glob(self, pattern: str):
        return self._fs.globStatus(
            Location(self._spark, f"{escape_glob(self)}/{pattern}")._path
        )

    def matches(self, pattern: str) -> list[Location]:
        """List children matching a glob pattern. Intended for a few directories, not data files."""
        return [self / match.getPath().getName() for match in self._glob(pattern) or []]

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching a glob pattern, or ``None``."""
        matches = self._glob(pattern)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def some_names(self, pattern: str, limit: int) -> list[str]:
        """Return up to ``limit`` child names matching a glob pattern. The rest stay in the JVM."""
        statuses = self._fs.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return [
            statuses[i].getPath().getName() for i in range(min(len(statuses), limit))
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class TemporaryFolder(Location):
    """A new directory created by this application, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def require_existing_path(spark: SparkSession, path: str) -> Location:
    """Return an input location, raising ``FileNotFoundError`` if it does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"input {path} does not exist")
    return location


def require_new_path(spark: SparkSession, path: str) -> Location:
    """Return an output location, raising ``FileExistsError`` if it already exists."""
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(f"output {path} already exists")
    return location


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, as recorded when Spark listed them.

    Spark defaults to the maximum possible size for a table of unknown size.
    """
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(relations.apply(i).stats().sizeInBytes()))
        for i in range(relations.size())
    )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())

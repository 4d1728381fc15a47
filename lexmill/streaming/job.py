"""Shared streaming infrastructure: file sources, triggers, checkpoints and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexmill.sources.filesystem import escape_glob, require_existing_path
from lexmill.sources.ledger import Ledger, LoadId
from lexmill.sources.scratch import materialize, scratch_scope
from lexmill.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet directory or a single file using the table's declared schema.

    Micro-batches are capped at ``files_per_batch`` files, so a retry never reprocesses a whole
    backlog.
    """
    location = require_existing_path(spark, path)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern because the file source treats any plain path as a directory.
    return reader.parquet(
        f"{escape_glob(location.parent)}/{{{escape_glob(location.name)}}}"
    )


def collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal, so filters on it can be pushed down to the scan."""
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Trigger at the interval ``every``, such as ``"1 minute"``, or use ``availableNow`` if unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update the tables in one directory.

    The checkpoint is stored in the same directory, so a restarted job resumes from it. Spark may
    replay a micro-batch after a restart; each batch commits as a single load, so it is applied
    exactly once. No job uses a watermark, so files may arrive out of order and arbitrarily late.
    """

    # Whether the query is stateful. Spark commits state only when a batch is fully consumed.
    stateful = False
    output_mode = "append"
    loads_between_folds = 16

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.ledger = Ledger(spark, path)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        """Write one micro-batch of the transformed stream, using ``batch_id`` as the load ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def not_yet_in(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop rows whose keys already exist in ``table``. Assumes duplicates share ``received_at``."""
        if not self.ledger.has_table(table):
            return df
        min_ts, max_ts = (
            collect_timestamp_literal(df, agg_fn("received_at"))
            for agg_fn in (F.min, F.max)
        )
        existing_df = self.ledger.read(table).filter(
            col("received_at").between(min_ts, max_ts)
        )
        return df.join(existing_df, list(keys), "left_anti")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job and return its running query."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .foreachBatch(self.process_batch)
        )
        return with_trigger(writer, every).start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Process all available input, or run until stopped if ``every`` is set.

        If no files have arrived yet, the job's tables are initialized empty.
        """
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.ledger.version() == 0:
            empty_df = self.spark.createDataFrame([], self.transform(*streams).schema)
            self.process_batch(empty_df, "empty start")
        return self.result()

    def process_batch(self, batch: DataFrame, batch_id: LoadId) -> None:
        """Write a micro-batch unless it is already committed, periodically compacting the tables."""
        with scratch_scope(self.spark):
            if self.stateful:
                batch = materialize(batch)
            if self.ledger.has_applied(batch_id):
                return
            self.store(batch, batch_id)
        if self.ledger.version() % self.loads_between_folds == 0:
            self.ledger.fold_recent()

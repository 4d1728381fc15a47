"""Streaming job that incrementally updates the n-gram index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.corpus.store import NgramStore
from lexmill.sources.ledger import LoadId
from lexmill.streaming.job import StreamJob


class NgramIndexStream(StreamJob):
    """Merges micro-batches of corpus lines, in any order, into a persisted index.

    Lines may arrive arbitrarily late, so every n-gram must be retained. That is too large for
    Spark's state store, so the persisted index serves as the state.
    """

    def __init__(self, spark: SparkSession, path: str, n: int, min_count: int):
        super().__init__(spark, path)
        self.index = NgramStore(spark, path, n)
        self._min_count = min_count

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("source", "text")

    def store(self, batch: DataFrame, batch_id: LoadId) -> None:
        self.index.add(batch_id, batch)

    def result(self) -> DataFrame:
        return self.index.entries(self._min_count)

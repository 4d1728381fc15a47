"""A table of daily payload statistics, updated incrementally from log loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from lexmill.functions.moments import merge_moments
from lexmill.operators.logs.requests import logged_day
from lexmill.operators.logs.statistics import moments_to_statistics, compute_moments
from lexmill.sources.ledger import TableLayout, Ledger, LoadId
from lexmill.sources.scratch import materialize, scratch_scope
from lexmill.sources.sinks import rebalance_by_partition

TABLE = "daily_payloads"
KEYS = ("base_url", "day")
LAYOUT = TableLayout(KEYS, partition_by=["day"])


def merge_stored_moments(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``stored`` and ``incoming`` moments, returning only the keys in ``incoming``."""
    return (
        stored.withColumn("touched", lit(False))
        .unionByName(incoming.withColumn("touched", lit(True)))
        .groupBy(*keys)
        .agg(*merge_moments(), bool_or("touched").alias("touched"))
        .filter("touched")
        .drop("touched")
    )


class DailyPayloadStore:
    """Stores moments per URL and request date. Requests without a timestamp have a null day."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path)

    def add(self, load_id: LoadId, requests: DataFrame) -> None:
        """Merge a load unless already applied. Late-arriving requests update their event date."""
        if self.ledger.has_applied(load_id):
            return
        moments = compute_moments(requests, "base_url", logged_day())
        with scratch_scope(self.ledger.spark), self.ledger.load(load_id) as load:
            if self.ledger.has_table(TABLE):
                moments = self._merged_with_stored(materialize(moments))
            load.write(TABLE, rebalance_by_partition(moments, "day"), LAYOUT)

    def _merged_with_stored(self, incoming: DataFrame) -> DataFrame:
        """Merge a load's moments with stored ones, reading only its date range and the null day."""
        min_day, max_day = incoming.agg(F.min("day"), F.max("day")).first()
        stored = self._groups().filter(
            col("day").isNull() | col("day").between(min_day, max_day)
        )
        return merge_stored_moments(stored, incoming, KEYS)

    def _groups(self) -> DataFrame:
        return self.ledger.read(TABLE)

    def statistics(self) -> DataFrame:
        """Return the count, sum, min, max, mean and variance per URL and day across all loads."""
        return moments_to_statistics(self._groups())

    def compact(self) -> None:
        """Compact all loads into one."""
        with self.ledger.load() as load:
            load.replace(TABLE, rebalance_by_partition(self._groups(), "day"), LAYOUT)
        self.ledger.retire_unused(TABLE)

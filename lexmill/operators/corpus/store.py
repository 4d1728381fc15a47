"""An incrementally updated n-gram index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from lexmill.operators.corpus.ngrams import (
    count_ngrams,
    frequent,
    ngram_occurrences,
    sum_over_sources,
)
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.ledger import TableLayout, Ledger, LoadId
from lexmill.sources.pruning import prune_by_values
from lexmill.sources.scratch import materialize

NGRAM_LAYOUT = TableLayout(sort_by=["ngram"])


class NgramStore:
    """Append-only store of n-gram counts per source.

    Rare n-grams are stored too, since they may reach a frequency threshold later. Counts are
    additive, so each load appends only its own and its cost is independent of the index size.
    Readers sum across loads after applying any n-gram filter. No row stores a list of sources.
    """

    def __init__(self, spark: SparkSession, path: str, n: int):
        require_positive(n=n)
        self.ledger = Ledger(spark, path)
        self._n = n
        self._table = f"counts_{n}"

    def add(self, load_id: LoadId, texts: DataFrame) -> None:
        """Append the n-gram counts of ``(source, text)`` rows. Idempotent per ``load_id``."""
        if self.ledger.has_applied(load_id):
            return
        counts = count_ngrams(
            ngram_occurrences(texts.select("source", "text"), self._n), "source"
        )
        with self.ledger.load(load_id) as load:
            load.write(
                self._table,
                counts.withColumn("load_id", lit(str(load_id))),
                NGRAM_LAYOUT,
            )

    def source_counts(self) -> DataFrame:
        """Return ``(ngram, source, freq)``, summed across loads."""
        counts = self.ledger.read(self._table)
        return counts.groupBy("ngram", "source").agg(F.sum("freq").alias("freq"))

    def entries(self, min_count: int = 1) -> DataFrame:
        """Return ``(ngram, freq, n_sources)`` for n-grams seen at least ``min_count`` times."""
        return frequent(sum_over_sources(self.source_counts()), min_count)

    def changes(self, load_id: LoadId, min_count: int) -> DataFrame:
        """Return the entries that would be missing or have a lower count without the given load.

        The load must not have been compacted yet. Only n-grams present in it are aggregated.
        """
        counts = self.ledger.read(self._table)
        in_load = col("load_id") == str(load_id)
        load_ngrams = materialize(counts.filter(in_load).groupBy("ngram").count())
        affected = skew_join(
            prune_by_values(counts, "ngram", load_ngrams),
            load_ngrams,
            ["ngram"],
            "left_semi",
            "count",
        )
        other_loads_freq = when(in_load, 0).otherwise(col("freq"))
        totals = affected.groupBy("ngram").agg(
            F.sum(other_loads_freq).alias("old_freq"),
            F.sum("freq").alias("freq"),
            count_distinct("source").alias("n_sources"),
        )
        status = when(col("old_freq") < min_count, "new").otherwise("updated")
        changed = frequent(totals, min_count).filter(col("freq") > col("old_freq"))
        return changed.withColumn("status", status)

    def compact(self) -> None:
        """Compact all loads into one, sorted by n-gram for efficient lookups."""
        counts = self.source_counts().withColumn("load_id", lit(None).cast("string"))
        with self.ledger.load() as load:
            load.replace(
                self._table, counts.repartitionByRange("ngram", "source"), NGRAM_LAYOUT
            )
        self.ledger.retire_unused(self._table)

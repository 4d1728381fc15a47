"""Trigram language model with interpolated Kneser-Ney smoothing.

The model is stored as five tables keyed by the tokens ``u v w``, so it scales with the corpus.
N-gram tables hold the final ``probability`` of each seen n-gram. Context tables hold the
``backoff`` weight applied to the next lower order for unseen n-grams (Chen and Goodman, 1998).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count

from lexmill.operators.corpus.ngrams import count_ngrams_by_tokens
from lexmill.operators.skew import skew_join
from lexmill.sources.ledger import Ledger, LoadTransaction
from lexmill.sources.scratch import materialize

TRIGRAM_COLUMNS = ("u", "v", "w")
BIGRAM_COLUMNS = ("v", "w")


class TrigramModel:
    """A trigram language model persisted in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Ledger(spark, path)

    def fit(self, texts: DataFrame, discount: float = 0.75) -> TrigramModel:
        """Fit the model on ``texts``, overwriting any existing model."""
        if not 0 <= discount <= 1:
            raise ValueError(f"discount must be from 0 to 1, not {discount}")
        # Lower orders use continuation counts: the number of distinct preceding tokens.
        trigrams = materialize(count_ngrams_by_tokens(texts, TRIGRAM_COLUMNS))
        bigrams = materialize(
            trigrams.groupBy(*BIGRAM_COLUMNS).agg(count("*").alias("freq"))
        )
        unigrams = bigrams.groupBy("w").agg(
            count("*").alias("freq"),
            (count("*") / bigrams.count()).alias("probability"),
        )
        with self._ledger.load(afresh=True) as txn:
            unigrams = txn.write("unigrams", unigrams)
            bigrams = _write_ngram_order(
                txn, "bigram", BIGRAM_COLUMNS, bigrams, unigrams, discount
            )
            _write_ngram_order(
                txn, "trigram", TRIGRAM_COLUMNS, trigrams, bigrams, discount
            )
        return self

    def seen_trigrams(self) -> DataFrame:
        """Return ``(ngram, freq, probability)`` for every trigram in the training data."""
        return _format_trigrams(self._ledger.read("trigrams"))

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``(ngram, freq, probability)`` for every trigram in ``texts``, seen or unseen.

        The probability is 0 if the last token never ended a trigram in the training data.
        """
        trigrams = materialize(count_ngrams_by_tokens(texts, TRIGRAM_COLUMNS))
        suffixes = materialize(
            trigrams.groupBy(*BIGRAM_COLUMNS).agg(count("*").alias("freq"))
        )
        bigrams = self._score_order(
            "bigram", BIGRAM_COLUMNS, suffixes, self._ledger.read("unigrams")
        )
        return _format_trigrams(
            self._score_order(
                "trigram", TRIGRAM_COLUMNS, trigrams, materialize(bigrams)
            )
        )

    def _score_order(
        self,
        order_name: str,
        token_cols: Sequence[str],
        ngrams: DataFrame,
        lower_order: DataFrame,
    ) -> DataFrame:
        """Add each n-gram's stored ``probability``, backing off to ``lower_order`` if unseen."""
        context_cols = token_cols[:-1]
        suffix_cols = token_cols[1:]
        backoffs = self._ledger.read(f"{order_name}_contexts").select(
            *context_cols, "backoff"
        )
        lower_order = lower_order.select(
            *suffix_cols, col("probability").alias("lower")
        )
        seen_ngrams = self._ledger.read(f"{order_name}s").drop("freq")
        probability = coalesce("probability", col("backoff") * col("lower"))
        return (
            skew_join(
                skew_join(ngrams, backoffs, context_cols, "left"),
                lower_order,
                suffix_cols,
                "left",
            )
            .fillna({"backoff": 1.0, "lower": 0.0})
            .join(seen_ngrams, list(token_cols), "left")
            .select(*token_cols, "freq", probability.alias("probability"))
        )


def _format_trigrams(trigrams: DataFrame) -> DataFrame:
    return trigrams.select(
        concat_ws(" ", *TRIGRAM_COLUMNS).alias("ngram"), "freq", "probability"
    )


def _write_ngram_order(
    txn: LoadTransaction,
    order_name: str,
    token_cols: Sequence[str],
    counts: DataFrame,
    lower_order: DataFrame,
    discount: float,
) -> DataFrame:
    """Discount one order's ``counts``, interpolate with ``lower_order`` and write its tables."""
    context_cols = token_cols[:-1]
    suffix_cols = token_cols[1:]
    contexts = counts.groupBy(*context_cols).agg(
        F.sum("freq").alias("total"),
        count("*").alias("forms"),
        (discount * count("*") / F.sum("freq")).alias("backoff"),
    )
    contexts = txn.write(f"{order_name}_contexts", contexts)
    lower_order = lower_order.select(
        *suffix_cols, col("freq").alias("uses"), col("probability").alias("lower")
    )
    joined = skew_join(
        skew_join(counts, contexts, context_cols, weight="forms"),
        lower_order,
        suffix_cols,
        weight="uses",
    )
    probability = (col("freq") - discount) / col("total") + col("backoff") * col(
        "lower"
    )
    smoothed = joined.select(*token_cols, "freq", probability.alias("probability"))
    return txn.write(f"{order_name}s", smoothed)

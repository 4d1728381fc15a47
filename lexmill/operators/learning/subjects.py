"""A multi-label model that predicts a case's catchphrases from its sentences.

There are too many labels to train one classifier each, so the model is a sparse table of term-label
evidence weights: how much more likely a label is in cases containing the term than overall. A
case's score for a label is the sum of the weights of its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    log,
    posexplode,
)

from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.skew import repartition_for_explode, skew_join
from lexmill.sources.ledger import Ledger
from lexmill.sources.scratch import materialize

# Pseudocount added to each term's document frequency to shrink the weights of rare terms.
SMOOTHING = 5

# Minimum log-likelihood ratio for a term-label co-occurrence to be significant (p < 0.002).
SIGNIFICANCE_THRESHOLD = 5

# Smaller weights are noise. Pruning them leaves few labels per term, however many labels exist.
MIN_EVIDENCE = 0.02


class SubjectModel:
    """A catchphrase prediction model persisted in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Ledger(spark, path)

    def fit(self, cases: DataFrame, min_cases: int) -> SubjectModel:
        """Train on the distinct ``terms`` and ``labels`` of stored cases.

        Labels that occur in fewer than ``min_cases`` cases are never predicted.
        """
        n_cases = cases.count()
        labelled = cases.select(explode("labels").alias("label"), "terms")
        label_counts = labelled.groupBy("label").agg(count("*").alias("label_cases"))
        doc_freqs = cases.select(explode("terms").alias("term")).groupBy("term").count()
        with self._ledger.load(afresh=True) as load:
            label_counts = label_counts.filter(col("label_cases") >= min_cases)
            label_counts = load.write("labels", label_counts)
            cooccurrences = (
                skew_join(labelled, label_counts, ["label"], weight="label_cases")
                .select("label", "label_cases", explode("terms").alias("term"))
                .groupBy("term", "label", "label_cases")
                .agg(count("*").alias("seen"))
                .filter(col("seen") > 1)
            )
            observed = col("seen")
            expected = col("label_cases") / n_cases * col("count")
            log_likelihood_ratio = observed * log(observed / expected) - (
                observed - expected
            )
            strength = (observed - expected) / (col("count") + SMOOTHING)
            evidence = (
                skew_join(
                    cooccurrences, materialize(doc_freqs), ["term"], weight="count"
                )
                .filter(
                    (strength >= MIN_EVIDENCE)
                    & (log_likelihood_ratio >= SIGNIFICANCE_THRESHOLD)
                )
                .select("term", "label", strength.alias("evidence"))
            )
            load.write("evidence", evidence)
        return self

    def propose(self, cases: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` labels per case as ``(id, rank, label)``.

        Expects stored cases with distinct ``terms``. If fewer than ``k`` labels have evidence, the
        most frequent labels fill the remaining ranks.
        """
        terms = repartition_for_explode(cases, "id").select(
            "id", explode("terms").alias("term")
        )
        matched_evidence = skew_join(
            terms, self._ledger.read("evidence"), ["term"]
        ).drop("term")

        most_frequent = (
            self._ledger.read("labels").orderBy(desc("label_cases"), "label").take(k)
        )
        fallback_labels = lit([row.label for row in most_frequent]).cast(
            "array<string>"
        )
        fallback = cases.select(
            "id", posexplode(fallback_labels).alias("usual_rank", "label")
        )

        scores = (
            matched_evidence.unionByName(fallback, allowMissingColumns=True)
            .groupBy("id", "label")
            .agg(F.round(F.sum("evidence"), 9), F.min("usual_rank"))
            .toDF("id", "label", "score", "usual_rank")
        )
        order = [desc_nulls_last("score"), asc_nulls_last("usual_rank"), "label"]
        return top_k_per_group(scores, ["id"], order, k).select("id", "rank", "label")

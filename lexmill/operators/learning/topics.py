"""Topic modelling of case sentences with latent Dirichlet allocation (LDA).

All eligible terms are used. Feature hashing bounds the size of the model broadcast in each
iteration, and a topic's words are recovered by joining with the stored vocabulary.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lexmill.operators.learning.topic_steps import (
    add_blocks,
    compute_sufficient_stats,
    compute_topic_weights,
    infer_topic_distributions,
)
from lexmill.operators.ranking import top_k_per_group
from lexmill.operators.skew import repartition_for_explode, skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.ledger import Ledger
from lexmill.sources.scratch import materialize, release

N_FEATURES = 2**18
TOPIC_DISTRIBUTION_SCHEMA = "id string, topic int, share double, topic_words string"


def _build_bags_of_words(cases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(id, features, counts)`` for cases with a term in the stored ``vocabulary``."""
    occurrences = cases.select("id", explode("terms").alias("term"))
    case_features = skew_join(
        occurrences, vocabulary, ["term"], weight="n_uses"
    ).select("id", "feature")
    feature_counts = sort_array(collect_list(struct("feature", "count")))
    return (
        repartition_for_explode(case_features, "id")
        .groupBy("id", "feature")
        .count()
        .groupBy("id")
        .agg(
            feature_counts["feature"].alias("features"),
            feature_counts["count"].alias("counts"),
        )
    )


def _run_em_iteration(
    bags: DataFrame, features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration and return the new counts and each restart's per-word log-likelihood."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(
        (features, compute_topic_weights(counts))
    )
    schema = "block bigint, sums binary"
    partial_stats = bags.mapInArrow(
        lambda batches: compute_sufficient_stats(batches, *broadcast_model.value),
        schema,
    )
    block_totals = sorted(
        partial_stats.groupBy("block").applyInArrow(add_blocks, schema).collect()
    )
    broadcast_model.destroy()
    log_likelihoods, *blocks = (np.frombuffer(row.sums) for row in block_totals)
    counts = np.concatenate(blocks).reshape(counts.shape)
    return counts, log_likelihoods / counts.sum(axis=(0, 2))


def _initialize_topic_counts(
    bags: DataFrame, features: np.ndarray, n_topics: int
) -> np.ndarray:
    """Initialize each topic with random noise plus the term counts of one hash-sampled case."""
    counts = np.random.default_rng(0).gamma(100, 0.01, (len(features), n_topics))
    seed_cases = bags.orderBy(xxhash64("id")).take(n_topics)
    for topic, case in zip(range(n_topics), cycle(seed_cases)):
        counts[np.searchsorted(features, case.features), topic] += case.counts
    return counts


def _train(
    bags: DataFrame,
    features: np.ndarray,
    n_topics: int,
    n_restarts: int,
    tolerance: float,
) -> np.ndarray:
    counts = _initialize_topic_counts(bags, features, n_restarts * n_topics).reshape(
        -1, n_restarts, n_topics
    )
    best_log_likelihoods = np.full(n_restarts, -np.inf)
    while True:
        counts, log_likelihoods = _run_em_iteration(bags, features, counts)
        if (log_likelihoods <= best_log_likelihoods + tolerance).all():
            return counts[:, log_likelihoods.argmax()]
        best_log_likelihoods = np.maximum(best_log_likelihoods, log_likelihoods)


class TopicModel:
    """An LDA model persisted as a vocabulary and topic counts over its hashed features.

    Both are empty if the training cases share no terms.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path)

    def fit(
        self,
        cases: DataFrame,
        n_topics: int,
        max_share: float = 0.2,
        tolerance: float = 0.005,
        starts: int = 3,
    ) -> TopicModel:
        """Train on the ``(id, terms)`` of stored cases, overwriting any existing model.

        Terms found in only one case, or in more than ``max_share`` of them, are dropped as
        uninformative. Each iteration reads all cases, and training stops once the per-word
        log-likelihood improves by no more than ``tolerance``. A run can converge with two subjects
        merged into one topic, so the best of ``starts`` random restarts is kept.
        """
        require_positive(n_topics=n_topics, starts=starts)
        if tolerance <= 0:
            raise ValueError(f"tolerance must be positive, not {tolerance}")
        eligible_terms = (
            cases.select("id", explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("n_uses"), count_distinct("id").alias("df"))
            .filter(col("df").between(2, max(2.0, max_share * cases.count())))
            .withColumn("feature", pmod(xxhash64("term"), lit(N_FEATURES)))
        )
        with self.ledger.load(afresh=True) as load:
            vocabulary = load.write("terms", eligible_terms)
            features = np.sort(
                vocabulary.select("feature").distinct().toArrow()[0].to_numpy()
            )
            bags = materialize(_build_bags_of_words(cases, vocabulary))
            counts = (
                _train(bags, features, n_topics, starts, tolerance)
                if len(features)
                else []
            )
            release(bags)
            columns = {
                "feature": features,
                "counts": pa.array(list(counts), pa.list_(pa.float64())),
            }
            load.write("topics", self.ledger.spark.createDataFrame(pa.table(columns)))
        return self

    def topic_words(self, n_words: int) -> list[list[str]]:
        """Return the top ``n_words`` words of each topic, most probable first."""
        total = aggregate("counts", lit(0.0), lambda acc, count: acc + count)
        weights = (
            self.ledger.read("terms")
            .join(self.ledger.read("topics").withColumn("total", total), "feature")
            .select("*", posexplode("counts").alias("topic", "count"))
            .withColumn("weight", col("n_uses") * col("count") / col("total"))
        )
        top_terms = top_k_per_group(
            weights, ["topic"], [desc("weight"), "term"], n_words
        )
        ranked_words = sort_array(collect_list(struct("rank", "term")))["term"]
        return [
            words
            for _, words in sorted(
                top_terms.groupBy("topic").agg(ranked_words).collect()
            )
        ]

    def mixes(self, cases: DataFrame, n_words: int) -> DataFrame:
        """Return each case's topic distribution as ``(id, topic, share, topic_words)``.

        Shares sum to 1 per case. A case with no in-vocabulary terms gets a uniform distribution.
        """
        topic_labels = [" ".join(words) for words in self.topic_words(n_words)]
        if not topic_labels:
            return cases.sparkSession.createDataFrame([], TOPIC_DISTRIBUTION_SCHEMA)
        topic_table = self.ledger.read("topics").toArrow().sort_by("feature")
        topics = compute_topic_weights(
            np.stack(topic_table["counts"].to_numpy())[:, None]
        )
        broadcast_model = cases.sparkSession.sparkContext.broadcast(
            (topic_table["feature"].to_numpy(), topics)
        )
        distributions = _build_bags_of_words(
            cases, self.ledger.read("terms")
        ).mapInArrow(
            lambda batches: infer_topic_distributions(batches, *broadcast_model.value),
            "id string, shares array<double>",
        )
        shares = coalesce("shares", lit([1 / len(topic_labels)] * len(topic_labels)))
        return (
            cases.join(distributions, "id", "left")
            .select("id", posexplode(shares).alias("topic", "share"))
            .withColumn("topic_words", get(lit(topic_labels), "topic"))
        )

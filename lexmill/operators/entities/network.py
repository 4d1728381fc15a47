"""Entity frequencies and co-occurrence across the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from lexmill.functions.case_fields import ENTITY_FIELDS
from lexmill.operators.entities.lists import entity_mentions
from lexmill.operators.pairs import generate_bucket_pairs
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize


def build_entity_directory(cases: DataFrame) -> DataFrame:
    """Return each entity's case count, first case id and ``rank`` within its kind.

    Ties share a rank. Ranks are computed over the few distinct counts, which avoids sorting all
    entities of a kind in a single task.
    """
    entities = materialize(
        entity_mentions(cases)
        .groupBy("kind", "entity")
        .agg(count("*").alias("n_cases"), F.min("id").alias("first_id"))
    )
    cumulative_window = Window.partitionBy("kind").orderBy(desc("n_cases"))
    rank = F.sum("count").over(cumulative_window) - col("count") + 1
    ranks = entities.groupBy("kind", "n_cases").count().withColumn("rank", rank)
    ranked = skew_join(
        entities, materialize(ranks), ["kind", "n_cases"], weight="count"
    )
    return ranked.select(*entities.columns, "rank")


def count_shared_cases(cases: DataFrame) -> DataFrame:
    """Return ``(a, b, weight, cases_a, cases_b)`` for entity pairs that share at least two cases.

    Entities are formatted as ``KIND:value``. Every such pair co-occurs in a case that is neither
    entity's largest, so candidate generation skips each entity's largest case. A huge case whose
    entities appear in no larger case therefore generates no pairs. A pair's count then misses at
    most one case, the smaller of the two largest, which a single lookup adds back.
    """
    sized_cases = cases.withColumn("size", size(concat(*ENTITY_FIELDS)))
    mentions = materialize(
        entity_mentions(sized_cases, "size").select(
            "id", "size", concat_ws(":", "kind", "entity").alias("entity")
        )
    )
    recurring_entities = materialize(
        mentions.groupBy("entity")
        .agg(count("*").alias("n_cases"), F.max(struct("size", "id")).alias("largest"))
        .filter(col("n_cases") > 1)
        .sortWithinPartitions("entity")
        .withColumn("member", monotonically_increasing_id())
    )
    bucket_members = (
        skew_join(mentions, recurring_entities, ["entity"], weight="n_cases")
        .filter(col("id") != col("largest.id"))
        .select(col("id").alias("bucket"), "member")
    )
    pairs = generate_bucket_pairs(materialize(bucket_members)).groupBy("a", "b").count()
    entity_stats = recurring_entities.select(
        "member", struct("entity", "n_cases", "largest"), "n_cases"
    )
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            entity_stats.toDF(side, f"{side}_facts", "reach"),
            [side],
            weight="reach",
        )
        pairs = pairs.drop("reach")
    stats_cols = "a_facts", "b_facts"
    a, b = col("a"), col("b")
    lookup_entity = when(a["largest"] < b["largest"], b["entity"]).otherwise(
        a["entity"]
    )
    return (
        pairs.select(
            least(*stats_cols).alias("a"), greatest(*stats_cols).alias("b"), "count"
        )
        .withColumns(
            {"id": least(a["largest"], b["largest"])["id"], "entity": lookup_entity}
        )
        .join(mentions, ["id", "entity"], "left")
        .select(
            a["entity"].alias("a"),
            b["entity"].alias("b"),
            (col("count") + col("size").isNotNull().cast("int")).alias("weight"),
            a["n_cases"].alias("cases_a"),
            b["n_cases"].alias("cases_b"),
        )
        .filter(col("weight") > 1)
    )


def cooccurrence(cases: DataFrame) -> DataFrame:
    """Return entity pairs that co-occur in at least two cases, with their ``lift``."""
    cases = materialize(cases.select("id", *ENTITY_FIELDS))
    marginal_product = col("cases_a").cast("double") * col("cases_b")
    lift = col("weight") * float(cases.count()) / marginal_product
    pairs = count_shared_cases(cases).withColumn("lift", lift)
    return pairs.withColumnsRenamed(
        {"a": "entity_a", "b": "entity_b", "weight": "n_cases"}
    )


def links(cases: DataFrame) -> DataFrame:
    """Return the entity graph as ``(a, b, weight)`` edges, weighted by shared case count."""
    return count_shared_cases(cases).select("a", "b", "weight")


def find_strong_links(cases: DataFrame) -> DataFrame:
    """Return the edges whose shared cases make up at least half of each entity's cases."""
    return count_shared_cases(cases).filter(
        2 * col("weight") >= greatest("cases_a", "cases_b")
    )

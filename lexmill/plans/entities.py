"""Named entity jobs: tagger responses, the gazetteer and the entity co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmill.functions.case_fields import ENTITY_FIELDS
from lexmill.operators import graph
from lexmill.operators.entities import gazetteer, network, responses
from lexmill.plans.inputs import (
    read_tagged_tokens,
    read_clean_cases,
    read_enriched_cases,
)
from lexmill.sources.scratch import materialize, resolve_output_path
from lexmill.sources.sinks import write_table
from lexmill.sources.tables import read_table


def explode_annotations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode tagger responses into one row per token, quarantining those with invalid JSON."""
    parsed = materialize(
        responses.parse_responses(read_table(spark, data_dir, "tagger_responses"))
    )
    write_table(
        responses.filter_invalid_json(parsed), resolve_output_path(spark, output)
    )
    return responses.explode_tagged_tokens(parsed)


def tagger_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagger responses by validation status (usable or the failure reason)."""
    return responses.audit_responses(read_table(spark, data_dir, "tagger_responses"))


def tagging_backlog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the backlog of texts that need retagging and return it without the text column."""
    tagger_responses = read_table(spark, data_dir, "tagger_responses")
    pending = responses.find_untagged_fields(
        read_clean_cases(spark, data_dir), tagger_responses
    )
    return write_table(pending, resolve_output_path(spark, output)).drop("text")


def entity_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent tagged tokens into full names and count the files that mention each."""
    return responses.extract_full_names(read_tagged_tokens(spark, data_dir))


def tag_entities_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each case's persons, locations and organizations by gazetteer lookup."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    enriched = gazetteer.enrich_from_gazetteer(
        read_clean_cases(spark, data_dir), gazetteer_df
    )
    return enriched.select("id", *ENTITY_FIELDS)


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix between tagger and gazetteer entity types."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    return gazetteer.agreement(read_tagged_tokens(spark, data_dir), gazetteer_df)


def learn_gazetteer(
    spark: SparkSession, data_dir: str, *, min_votes: int = 2, output: str | None = None
) -> DataFrame:
    """Learn a gazetteer from tagger responses, write it, and return it with new entries flagged."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    learned = materialize(
        gazetteer.learn(read_tagged_tokens(spark, data_dir), gazetteer_df, min_votes)
    )
    entries = learned.select("token", col("kind").alias("tag"))
    write_table(entries, resolve_output_path(spark, output))
    return learned


def entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank persons, locations and organizations by the number of cases that mention them."""
    return network.build_entity_directory(read_enriched_cases(spark, data_dir))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that co-occur in cases and score their association relative to chance."""
    return network.cooccurrence(read_enriched_cases(spark, data_dir))


def entity_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each entity's PageRank centrality in the co-occurrence graph."""
    ranks = graph.pagerank(network.links(read_enriched_cases(spark, data_dir)), damping)
    return ranks.withColumnRenamed("node", "entity")


def entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of entities linked by strong co-occurrence."""
    components = graph.connected_components(
        network.find_strong_links(read_enriched_cases(spark, data_dir))
    )
    return components.withColumnRenamed("node", "entity")


def entity_communities(
    spark: SparkSession, data_dir: str, *, tolerance: float = 5e-3
) -> DataFrame:
    """Detect Louvain communities in the entity co-occurrence graph."""
    communities = graph.louvain_communities(
        network.links(read_enriched_cases(spark, data_dir)), tolerance
    )
    return communities.toDF("entity", "community_id", "community_size")

"""Per-case entity lists: the distinct person, location and organization tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    when,
)

from lexmill.functions.annotations import ENTITY_KINDS, OUTSIDE_TAG
from lexmill.functions.arrays import explode_labelled
from lexmill.functions.case_fields import ENTITY_FIELDS, TAGGED_FIELDS

FIELD_BY_KIND = dict(zip(ENTITY_KINDS, ENTITY_FIELDS))


def texts_to_tag(cases: DataFrame, *keys: str) -> DataFrame:
    """Unpivot cleaned cases to ``(*keys, field, text)``, one row per non-empty field to tag.

    The fields to tag are the catchphrases and the sentences.
    """
    texts = explode_labelled({field: col(field) for field in TAGGED_FIELDS})
    unpivoted = cases.select(*keys, texts.alias("field", "text"))
    return unpivoted.filter(col("text") != "")


def filter_entity_tokens(tokens: DataFrame) -> DataFrame:
    """Keep the tokens classified as a person, location or organization."""
    return tokens.filter(col("kind") != OUTSIDE_TAG)


def with_entity_lists(cases: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a sorted, deduplicated array per entity kind from ``(file_id, kind, token)`` rows.

    Cases with no matching tokens get empty arrays.
    """
    list_aggs = [
        sort_array(collect_set(when(col("kind") == kind, col("token")))).alias(field)
        for kind, field in FIELD_BY_KIND.items()
    ]
    lists_by_file = filter_entity_tokens(tokens).groupBy("file_id").agg(*list_aggs)
    coalesced_cols = {field: coalesce(field, array()) for field in ENTITY_FIELDS}
    return cases.join(lists_by_file, "file_id", "left").withColumns(coalesced_cols)


def with_empty_lists(cases: DataFrame) -> DataFrame:
    """Add the three entity columns as empty arrays, for collections that skip entity tagging."""
    return cases.withColumns(
        {field: array().cast("array<string>") for field in ENTITY_FIELDS}
    )


def entity_mentions(cases: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the entity lists of enriched cases into ``(id, *extra_cols, kind, entity)`` rows."""
    entity_lists = explode_labelled(
        {kind: col(field) for kind, field in FIELD_BY_KIND.items()}
    )
    unpivoted = cases.select("id", *extra_cols, entity_lists.alias("kind", "entity"))
    return unpivoted.withColumn("entity", explode("entity"))

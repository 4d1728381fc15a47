"""Exact-duplicate grouping, so that a similarity join compares each group only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
)

from lexmill.operators.skew import repartition_for_explode, skew_join
from lexmill.sources.scratch import materialize

DUPLICATES_PER_TILE = 1024


def content_fingerprint(entry: Column) -> Column:
    """Aggregate the fingerprints of a set's entries into one order-independent fingerprint."""
    return struct(
        bit_xor(entry["high"]).alias("high"), bit_xor(entry["low"]).alias("low")
    )


def group_duplicates(owners: DataFrame) -> DataFrame:
    """Add the representative (``original``) and size (``copies``) of each row's duplicate group.

    ``owners`` must be a materialized table of ``(owner, content, ...)`` rows.
    """
    groups = owners.groupBy("content").agg(
        F.min("owner").alias("original"), count("*").alias("copies")
    )
    return materialize(
        skew_join(owners, materialize(groups), ["content"], weight="copies")
    )


def get_representatives(duplicate_groups: DataFrame) -> DataFrame:
    """Return the one row per duplicate group that is used in the similarity join."""
    return duplicate_groups.filter(col("owner") == col("original"))


def expand_duplicate_pairs(pairs: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Expand pairs ``(a, b, ...)`` of representatives into all pairs of their groups' members.

    A self-pair expands to the pairs within that group. Large groups are split into tiles to
    distribute the expansion across tasks.
    """
    metric_cols = [name for name in pairs.columns if name not in ("a", "b")]
    tiles = (
        duplicate_groups.filter(col("copies") > 1)
        .groupBy(
            "original",
            pmod(xxhash64("owner"), ceil(col("copies") / DUPLICATES_PER_TILE)),
        )
        .agg(collect_list("owner"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            tiles.toDF(side, f"{side}_tile", f"{side}_copies"), side, "left"
        )
    return (
        repartition_for_explode(pairs, "a", "b", "a_tile", "b_tile")
        .withColumn("x", explode(coalesce("a_copies", array("a"))))
        .withColumn("y", explode(coalesce("b_copies", array("b"))))
        .filter((col("a") != col("b")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"), *metric_cols)
    )

"""Generate candidate pairs within buckets already narrowed by filtering or hashing.

Buckets can still be large, so they are split into tiles that are joined pairwise. No task has to
hold an entire large bucket, and no candidate pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lexmill.operators.skew import repartition_for_explode, skew_join
from lexmill.sources.scratch import materialize

TILE_SIZE = 256


def generate_tile_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Return each bucket's tile pairs as ``left`` and ``right`` arrays; ``same`` flags self-pairs.

    ``members`` is a materialized ``(bucket, member)`` table. Single-member buckets are skipped.
    """
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    n_tiles = ceil(col("size") / tile_size).cast("int")
    tiles = materialize(
        skew_join(members, materialize(bucket_sizes), ["bucket"], weight="size")
        .groupBy("bucket", pmod(xxhash64("member"), n_tiles).cast("int").alias("tile"))
        .agg(collect_list("member").alias("left"))
    )
    diagonal = tiles.withColumns({"right": col("left"), "same": lit(True)})
    replicated_tiles = tiles.filter(col("tile") > 0).select(
        "bucket",
        explode(sequence(lit(0), col("tile") - 1)).alias("tile"),
        col("left").alias("right"),
        lit(False).alias("same"),
    )
    off_diagonal = repartition_for_explode(replicated_tiles, "bucket", "tile").join(
        tiles.hint("merge"), ["bucket", "tile"]
    )
    return (
        repartition_for_explode(diagonal, "bucket", "tile")
        .unionByName(off_diagonal)
        .select("left", "right", "same")
    )


def generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Return member pairs ``(a, b)`` with ``a < b``, once for each bucket that contains both."""
    tile_pairs = generate_tile_pairs(members, TILE_SIZE)
    return (
        tile_pairs.select("right", "same", explode("left").alias("x"))
        .select("x", "same", explode("right").alias("y"))
        .filter(~col("same") | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )

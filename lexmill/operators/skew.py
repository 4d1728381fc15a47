"""Join and partitioning helpers for handling data skew."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    pmod,
    spark_partition_id,
    xxhash64,
)

from lexmill.functions.arrays import index_range
from lexmill.sources.filesystem import get_size_in_bytes
from lexmill.sources.scratch import materialize

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
SALTED_KEYS = 10_000
ROWS_PER_SALT = 1_000_000
TASKS_PER_MERGE = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's files fit within the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    threshold_bytes = int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    return get_size_in_bytes(df) <= threshold_bytes


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table.

    ``lookup`` must be a materialized table, or a selection from one, so that its files bound its
    size. It is broadcast if they fit within the session's broadcast threshold. Otherwise a shuffle
    join is used and hot keys are salted. ``weight`` names a column of ``lookup`` with each key's
    approximate row count in ``df``; if omitted, the counts are computed. ``how`` must be an inner
    or a left join.
    """
    keys = list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    if weight is None:
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    else:
        key_counts = lookup.select(*keys, col(weight).alias("_rows"))
    return _salted_join(df, lookup, keys, how, key_counts)


def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add ``a_fact`` and ``b_fact`` to pairs ``(a, b)`` from a two-column ``(node, fact)`` table.

    ``attributes`` is first filtered to paired nodes to limit data movement. High-degree nodes are
    salted.
    """
    pairs = materialize(pairs)
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    paired_attributes = materialize(
        attributes.toDF("node", "fact").join(degrees, "node")
    )
    for side in ("a", "b"):
        lookup = paired_attributes.toDF(side, f"{side}_fact", "_partners")
        pairs = skew_join(pairs, lookup, [side], weight="_partners").drop("_partners")
    return pairs


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, key_counts: DataFrame
) -> DataFrame:
    hot_keys = materialize(
        key_counts.filter(col("_rows") > ROWS_PER_SALT)
        .groupBy(xxhash64(*keys).alias("_key"))
        .agg(ceil(F.max("_rows") / ROWS_PER_SALT).cast("int").alias("_salts"))
        .orderBy(desc("_salts"))
        .limit(SALTED_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.drop("_key").fillna(1, ["_salts"])

    # Salts must be deterministic across task retries, so avoid randomness and floating-point sums.
    # The partition ID spreads out rows that are identical in every column.
    stable_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
    ]
    salt = pmod(F.hash(spark_partition_id(), *stable_cols), col("_salts"))
    salted = with_salt_count(df).withColumn("_salt", salt).drop("_salts")
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(index_range(col("_salts")))
    )
    return shuffle_join(salted, replicated.drop("_salts"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates an exploded table's size from its source files, so it may try to broadcast a
    table that is many times larger than estimated.
    """
    return left.join(right.hint("merge"), list(on), how)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, so Spark does not coalesce the rows into a few tasks."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def sketch_merge_key() -> Column:
    """Return a key for a two-stage sketch merge, so no task receives every partition's sketch."""
    return floor(spark_partition_id() / TASKS_PER_MERGE)

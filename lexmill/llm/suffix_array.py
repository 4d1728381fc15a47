"""Distributed suffix array and longest common prefix (LCP) construction using DataFrames.

The input is a materialized table of many sequences, with one row per item: its non-negative
``symbol``, its position ``at``, and ``remaining``, the number of items from it to the end of its
sequence. Positions are unique, and consecutive within a sequence. Suffixes do not cross sequences.

Windows are partitioned by sequence or by block of the array. Equal suffixes are aggregated before
shuffles and salted in joins, so a heavily repeated passage does not cause task skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    zip_with,
)

from lexmill.llm.columns import int_array_literal, integer_divide
from lexmill.llm.ordering import get_shuffle_partitions, exclusive_prefix_sum
from lexmill.operators.skew import skew_join, shuffle_join
from lexmill.sources.scratch import materialize, release

# Each round sorts on four ranks instead of two, doubling the prefix length twice per sort.
DOUBLINGS_PER_ROUND = 2
GROWTH_FACTOR = 2**DOUBLINGS_PER_ROUND
BLOCKS_PER_TASK = 4
END_SENTINEL = -1


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence_end")


def _with_sequence_end(df: DataFrame) -> DataFrame:
    return df.withColumn("sequence_end", col("at") + col("remaining"))


def _run_prefix_doubling(items: DataFrame) -> list[DataFrame]:
    """Run prefix doubling with discarding (Dementiev et al., 2008), materializing each round.

    Ranks order the prefixes of a given length, and the ranks of adjacent prefixes determine the
    rank of a longer one. A suffix is ``tied`` while its rank is not unique and it extends beyond
    that length. Its ``path`` lists its ranks up to that point, so sorting by path sorts the
    suffixes. A sequence stays ``open`` for the next round only while it has a tied suffix.
    """
    suffixes = items.select(
        "at",
        "remaining",
        col("symbol").alias("rank"),
        array("symbol").alias("path"),
        (col("remaining") > 1).alias("tied"),
    )
    rank_cols, prefix_length, rounds, rank_tables = (
        [f"part_{n}" for n in range(GROWTH_FACTOR)],
        1,
        [],
        [],
    )
    while True:
        lead_ranks = [
            lead("rank", n * prefix_length, END_SENTINEL)
            .over(_sequence_window().orderBy("at"))
            .alias(rank_col)
            for n, rank_col in enumerate(rank_cols)
        ]
        is_open = F.max("tied").over(_sequence_window()).alias("open")
        with_lead_ranks = _with_sequence_end(suffixes).select(
            "at", "remaining", "path", "tied", *lead_ranks, is_open
        )
        rounds.append(materialize(with_lead_ranks))
        release(*rank_tables)
        open_suffixes = rounds[-1].filter("open")
        if open_suffixes.isEmpty():
            return rounds
        prefixes = open_suffixes.groupBy(*rank_cols).count().orderBy(*rank_cols)
        rank_tables = [
            materialize(prefixes.withColumn("rank", monotonically_increasing_id()))
        ]
        prefix_length *= GROWTH_FACTOR
        tied, path = col("tied"), col("path")
        suffixes = skew_join(
            open_suffixes, rank_tables[0], rank_cols, weight="count"
        ).select(
            "at",
            "remaining",
            "rank",
            when(tied, array_append(path, col("rank"))).otherwise(path).alias("path"),
            (tied & (col("count") > 1) & (col("remaining") > prefix_length)).alias(
                "tied"
            ),
        )


def _pair_adjacent_suffixes(items: DataFrame) -> DataFrame:
    """Return each suffix with its ``index``, its predecessor ``other``, and bounds on their LCP."""
    rounds = _run_prefix_doubling(items)
    finished = reduce(
        DataFrame.union, [round_df.filter(~col("open")) for round_df in rounds]
    )
    sorted_suffixes = materialize(
        finished.select("at", "remaining", "path")
        .orderBy("path", "at")
        .withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    release(*rounds)
    partition_sizes = dict(sorted_suffixes.groupBy("range").count().collect())
    # The lower 33 bits of monotonically_increasing_id are the row number within the partition.
    index = exclusive_prefix_sum(partition_sizes, col("range")) + col("row") % 2**33
    current = sorted_suffixes.select(index.alias("index"), "at", "remaining", "path")
    previous = current.withColumn("index", col("index") + 1).toDF(
        "index", "other", "room", "route"
    )

    rank_matches = zip_with("path", "route", Column.eqNullSafe)
    n_matching_ranks = coalesce(
        array_position(array_append(rank_matches, False), False) - 1, lit(0)
    )
    prefix_length = F.pow(lit(GROWTH_FACTOR), n_matching_ranks).cast("bigint")
    min_remaining = least("remaining", "room")
    pairs = current.join(previous, "index", "left").select(
        "index",
        "at",
        "remaining",
        "other",
        "room",
        least(integer_divide(prefix_length, GROWTH_FACTOR), min_remaining).alias(
            "at_least"
        ),
        least(prefix_length - 1, min_remaining).alias("at_most"),
    )
    can_advance = (col("at_least") > 0) & (col("room") > 1)
    expected_other = lag(when(can_advance, col("other") + 1)).over(
        _sequence_window().orderBy("at")
    )
    is_reducible = coalesce(col("other") == expected_other, lit(False))
    adjacent_pairs = materialize(
        _with_sequence_end(pairs).withColumn("follows", is_reducible).drop("room")
    )
    release(sorted_suffixes)
    return adjacent_pairs


def build_suffix_array(items: DataFrame) -> DataFrame:
    """Return the suffix array as ``(index, at, lcp)``, where ``lcp`` is with the previous suffix.

    Equal suffixes are ordered by position. The round in which two adjacent suffixes diverged bounds
    their LCP. If a pair is just the pair one position earlier advanced by one item, its LCP is
    reducible: one less than that pair's. Only irreducible pairs are compared item by item, which
    takes O(n log n) work (Karkkainen, Manzini and Puglisi, 2009).
    """
    adjacent_pairs = _pair_adjacent_suffixes(items)
    probes = adjacent_pairs.filter(
        ~col("follows") & (col("at_least") < col("at_most"))
    ).select(
        "at", "other", explode(sequence("at_least", col("at_most") - 1)).alias("offset")
    )
    for side in ("at", "other"):
        symbols = items.select(
            col("at").alias("probe"), col("symbol").alias(f"{side}_symbol")
        )
        probes = probes.withColumn("probe", col(side) + col("offset"))
        probes = shuffle_join(probes, symbols, ["probe"])
    mismatches = (
        probes.filter(col("at_symbol") != col("other_symbol"))
        .groupBy("at")
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = when(~col("follows"), col("at") + coalesce("mismatch", "at_most"))
    lcp = last(match_end, ignorenulls=True).over(
        _sequence_window().orderBy("at")
    ) - col("at")
    with_mismatch = adjacent_pairs.join(materialize(mismatches), "at", "left")
    return with_mismatch.select("index", "at", lcp.alias("lcp"))


def _with_intervals(entries: DataFrame) -> DataFrame:
    """Add each entry's array ``block`` and the start index of its LCP ``interval``."""
    n_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(entries)
    block = integer_divide(col("index"), entries.count() // n_blocks + 1).cast("int")
    last_start = F.max(when(col("lcp") < col("depth"), col("index")).otherwise(0))
    last_start_by_block = dict(entries.groupBy(block).agg(last_start).collect())
    carried_starts = accumulate(
        (last_start_by_block.get(n, 0) for n in range(n_blocks)), max, initial=0
    )
    start_in_block = last_start.over(Window.partitionBy("block").orderBy("index"))
    interval = greatest(start_in_block, get(int_array_literal(carried_starts), "block"))
    return (
        entries.withColumn("block", block)
        .withColumn("interval", interval)
        .drop("depth")
    )


def find_repeated_prefixes(entries: DataFrame) -> DataFrame:
    """Return ``(at, original, length)`` for each suffix that shares a prefix with an earlier one.

    ``entries`` is a suffix array with a ``depth`` column, the minimum match length for each suffix.
    Suffixes that match to that depth must have the same ``depth``; they form one LCP interval.
    ``original`` is the smallest position in the interval, and ``length``, the prefix length shared
    with it, is the minimum LCP between the two entries in the array.
    """
    materialized = materialize(entries)
    entries = materialize(_with_intervals(materialized))
    release(materialized)
    intervals = entries.groupBy("interval").agg(
        F.min("at").alias("original"),
        min_by("index", "at").alias("centre"),
        count("*").alias("size"),
    )
    repeated_intervals = materialize(intervals.filter(col("size") > 1))
    members = skew_join(
        entries, repeated_intervals, ["interval"], weight="size"
    ).withColumn("side", when(col("index") > col("centre"), 1).otherwise(-1))

    def min_preceding_lcp(partition_cols: list[str], order_col: str) -> Column:
        outward_window = Window.partitionBy(*partition_cols).orderBy(
            col(order_col) * col("side")
        )
        return F.min("lcp").over(
            outward_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    segment_keys = ["interval", "side", "block"]
    cross_block_min = (
        members.groupBy(*segment_keys)
        .agg(F.min("lcp").alias("lcp"))
        .select(
            *segment_keys,
            min_preceding_lcp(["interval", "side"], "block").alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    current_lcp = when(col("side") > 0, col("lcp"))
    length = least(min_preceding_lcp(segment_keys, "index"), "carried", current_lcp)
    return (
        members.join(materialize(cross_block_min), segment_keys, "left")
        .select("at", "original", length.alias("length"))
        .filter(col("at") != col("original"))
    )

"""Tests for the skew join, running total, pair generation, similarity and graph operators."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lexmill.operators import graph
from lexmill.operators.pairs import generate_bucket_pairs
from lexmill.operators.ranking import add_running_totals
from lexmill.operators.similarity.cosine import find_cosine_pairs
from lexmill.operators.similarity.jaccard import find_jaccard_pairs
from lexmill.operators.skew import skew_join
from lexmill.sources.scratch import materialize
from tests.brute_force import graph as brute
from tests.support.compare import assert_rows_equal


def get_max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("how", "weight"), [("inner", "n"), ("left", None), ("left_semi", "n")]
)
def test_skew_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_large, how, weight
):
    skewed_df = spark.createDataFrame(
        [("hot",)] * 400 + [("cold",), ("unknown",), (None,)], "k string"
    )
    skewed_df = skewed_df.repartition(32)
    lookup_df = materialize(
        spark.createDataFrame([("hot", 400), ("cold", 1)], "k string, n long")
    )
    joined_df = skew_join(skewed_df, lookup_df, ["k"], how, weight)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "k", how).collect())
    assert get_max_partition_fraction(joined_df) < 1 / 3


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    groups = {"hot": list(range(-50, 250)), "a": [7], "z": [1, 2]}
    df = spark.createDataFrame(
        [(k, x) for k, xs in groups.items() for x in xs], ["k", "x"]
    )
    expected = [
        (k, *pair, sum(xs))
        for k, xs in groups.items()
        for pair in zip(xs, accumulate(xs))
    ]
    assert_rows_equal(
        add_running_totals(df, ["k"], ["x"], {"total": col("x")}), expected
    )


def test_large_bucket_pairs_are_unique_and_spread_across_partitions(spark, as_if_large):
    rows = [(0, member) for member in range(60)] + [(1, 1), (1, 2), (2, 5)]
    pairs_df = generate_bucket_pairs(
        materialize(spark.createDataFrame(rows, "bucket int, member int"))
    )
    assert_rows_equal(pairs_df, [*combinations(range(60), 2), (1, 2)])
    assert get_max_partition_fraction(pairs_df) < 1 / 3


@pytest.mark.parametrize("threshold", [1 / 3, 0.5, 0.8])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    sets = {owner: set(rng.sample(range(12), rng.randint(1, 9))) for owner in range(70)}
    sets |= {100 + owner: sets[owner % 2] for owner in range(5)}
    items_df = spark.createDataFrame(
        [(o, i) for o in sets for i in sets[o]], "owner int, item int"
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert_rows_equal(find_jaccard_pairs(items_df, threshold), expected)


def test_cosine_join_finds_pairs_just_above_threshold_and_none_below(spark):
    rows = []
    for pair_id in range(200):
        n_shared = 71 if pair_id < 100 else 69
        for side in (0, 1):
            terms = [
                f"{pair_id} {i} {side if i >= n_shared else ''}" for i in range(100)
            ]
            rows += [(2 * pair_id + side, term, 1.0) for term in terms]
    pairs = find_cosine_pairs(
        spark.createDataFrame(rows, ["id", "term", "weight"]), 0.7
    ).collect()
    assert all(
        row.b == row.a + 1 < 200 and row.similarity == pytest.approx(0.71)
        for row in pairs
    )
    assert len(pairs) >= 97


def create_edges_df(spark, edges):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return spark.createDataFrame(rows, "a int, b int, weight long")


def test_connected_components_on_long_chain_and_star(spark):
    edges = {(i, i + 1): 1 for i in range(200)} | {(999, 300 + i): 1 for i in range(50)}
    assert_rows_equal(
        graph.connected_components(create_edges_df(spark, edges)),
        brute.connected_components(edges),
    )


def test_pagerank_on_partitioned_hub_and_chain(spark, as_if_large):
    edges = {(0, i): i * i for i in range(1, 30)} | {
        (i, i + 1): 1 for i in range(29, 45)
    }
    assert_rows_equal(
        graph.pagerank(create_edges_df(spark, edges)),
        brute.pagerank(edges),
        tolerance=5e-4,
    )


def test_louvain_separates_cliques_connected_by_hub(spark):
    cliques = [range(10 * i, 10 * i + 8) for i in range(4)]
    edges = {pair: 3 for clique in cliques for pair in combinations(clique, 2)}
    edges |= {(node, 99): 2 for clique in cliques for node in clique}
    communities_df = (
        graph.louvain_communities(create_edges_df(spark, edges))
        .filter("node != 99")
        .drop("group_size")
    )
    assert_rows_equal(
        communities_df, [(node, clique[0]) for clique in cliques for node in clique]
    )


def test_louvain_modularity_on_ordered_chain(spark):
    edges = {(i, i + 1): 1 for i in range(2000)}
    communities = dict(
        graph.louvain_communities(create_edges_df(spark, edges))
        .select("node", "group_id")
        .collect()
    )
    baseline = {node: node // 45 for node in communities}
    assert brute.modularity(edges, communities) >= 0.9 * brute.modularity(
        edges, baseline
    )


def test_louvain_modularity_on_ring_of_cliques(spark):
    edges = {
        pair: 1 for n in range(200) for pair in combinations(range(5 * n, 5 * n + 5), 2)
    }
    edges |= {(5 * n + 4, (5 * n + 5) % 1000): 1 for n in range(200)}
    communities = dict(
        graph.louvain_communities(create_edges_df(spark, edges))
        .select("node", "group_id")
        .collect()
    )
    baseline = {node: node // 20 for node in communities}
    assert brute.modularity(edges, communities) >= 0.9 * brute.modularity(
        edges, baseline
    )

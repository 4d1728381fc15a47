"""Algorithms on undirected graphs, given as ``(a, b, weight)`` with one row per edge.

Each iteration is a join and a map-side aggregation. State is materialized periodically, so
recovering from a lost executor is cheap. A node's neighbours are never collected in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from lexmill.functions.arrays import explode_both_directions, index_range
from lexmill.operators.skew import fits_broadcast, skew_join
from lexmill.sources.scratch import materialize, release

LINKS_PER_SLICE = 100_000
STEPS_PER_WRITE = 3
PASSES_WITHOUT_GAIN = 2
FREE_SHARE = 0.8


def _to_directed_edges(links: DataFrame, *extra_cols: str) -> DataFrame:
    return links.select(
        explode_both_directions("a", "b").alias("node", "neighbour"), *extra_cols
    )


def _sum(column: str) -> Column:
    return F.sum(column).alias(column)


def _self_message_value(column: str) -> Column:
    """Return an aggregate that selects the value a node sent over its self-loop."""
    return F.max(when(col("node") == col("neighbour"), col(column))).alias(column)


class Graph:
    """A graph prepared for message passing.

    The edges of high-degree nodes are salted into slices to spread them across tasks. Every node
    also has a zero-weight self-loop, which carries its state through an iteration without a second
    join.
    """

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        edges = _to_directed_edges(self.links, "weight")
        self.nodes = materialize(
            edges.groupBy("node").agg(
                F.count("*").alias("n_links"), F.sum("weight").alias("strength")
            )
        )
        self.n_nodes, self.total_strength = self.nodes.agg(
            F.count("*"), F.sum("strength")
        ).first()
        salt = pmod(F.hash("neighbour"), self._slices()).alias("slice")
        salted_edges = skew_join(edges, self.nodes, ["node"], weight="n_links")
        salted_edges = salted_edges.select("node", salt, "neighbour", "weight")
        self_loops = self.nodes.select("node", lit(0), "node", lit(0))
        self._edges = materialize(salted_edges.union(self_loops))
        # State has one row per node, so the size of the node table determines the join strategy.
        self._state_join = "broadcast" if fits_broadcast(self.nodes) else "shuffle_hash"

    @staticmethod
    def _slices() -> Column:
        return ceil(col("n_links") / LINKS_PER_SLICE).cast("int")

    def send(self, state: DataFrame) -> DataFrame:
        """Emit each ``(node, n_links, ...)`` row once per ``neighbour``, with the edge ``weight``."""
        replicated_state = state.withColumn(
            "slice", explode(index_range(self._slices()))
        )
        return self._edges.join(
            replicated_state.hint(self._state_join), ["node", "slice"]
        )

    def release(self) -> None:
        """Release the graph's materialized tables."""
        release(self.links, self.nodes, self._edges)


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank as ``(node, n_links, score)``, to a relative ``tolerance``.

    An undirected graph has real eigenvalues, which allows Chebyshev acceleration. This takes about
    a third as many steps as power iteration. The stopping criterion uses a per-node error bound:
    the node's strength times the maximum residual per unit strength, divided by ``1 - damping``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    graph = Graph(links)
    if graph.n_nodes == 0:
        return graph.nodes.select("node", "n_links", lit(0.0).alias("score"))
    score = col("score")
    previous = col("previous")
    strength = col("strength")
    teleport = (1 - damping) / graph.n_nodes
    initial_score = teleport + damping * strength / graph.total_strength
    state = graph.nodes.withColumns({"score": initial_score, "previous": initial_score})

    message_aggs = [
        (teleport + damping * F.sum(score * col("weight") / strength)).alias("plain"),
        *map(_self_message_value, ("n_links", "strength", "score", "previous")),
    ]
    momentum, checkpoint = 1.0, state
    for step in count(1):
        state = (
            graph.send(state)
            .groupBy("neighbour")
            .agg(*message_aggs)
            .select(
                col("neighbour").alias("node"),
                "n_links",
                "strength",
                (previous + momentum * (col("plain") - previous)).alias("score"),
                score.alias("previous"),
                "plain",
            )
        )
        momentum = 1 / (1 - damping**2 * (0.5 if step == 1 else momentum / 4))
        if step % STEPS_PER_WRITE == 0:
            state = materialize(state)
            release(checkpoint)
            checkpoint = state
            max_residual, min_score_ratio = state.agg(
                F.max(F.abs(col("plain") - previous) / strength),
                F.min(col("plain") / strength),
            ).first()
            if max_residual <= tolerance * (1 - damping) * min_score_ratio:
                return state.select("node", "n_links", col("plain").alias("score"))


def _contract_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``label`` and drop the resulting self-loops."""
    for endpoint in ("a", "b"):
        endpoint_labels = labels.select(col("node").alias(endpoint), "label", "n_links")
        links = skew_join(links, endpoint_labels, [endpoint], weight="n_links").drop(
            endpoint, "n_links"
        )
        links = links.withColumnRenamed("label", endpoint)
    cross_edges = links.filter(col("a") != col("b"))
    return cross_edges.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _resolve_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each node's final group from materialized ``(node, label)`` tables, each of which
    merges the previous level's labels. Starting from the coarsest level keeps the joins small.
    """
    labels = levels[-1].select("node", "label")
    for finer in reversed(levels[:-1]):
        joined = skew_join(finer, labels.toDF("label", "onward"), ["label"], "left")
        resolved = joined.select("node", coalesce("onward", "label").alias("label"))
        coarser, labels = labels, materialize(resolved)
        release(coarser, finer)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labels, materialize(groups), ["label"], weight="group_size").drop(
        "label"
    )


def _pass_sort_key(number: int, node_col: str) -> Column:
    order = xxhash64(lit(number), node_col) if number % 2 else lit(0)
    return struct(order.alias("order"), col(node_col).alias("name"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for every node with at least one edge.

    ``group_id`` is the smallest node in the component. In each iteration, every node merges into
    whichever of itself and its neighbours sorts first. Odd iterations use a new hash order, which
    shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, 2020), so even a long chain
    takes a logarithmic number of iterations. Even iterations use the natural node order, which
    collapses a star centred on its smallest node in one step.
    """
    links = materialize(links.select("a", "b"))
    levels = []
    while not levels or not links.isEmpty():
        node_key, neighbour_key = (
            _pass_sort_key(len(levels), endpoint) for endpoint in ("node", "neighbour")
        )
        labels = (
            _to_directed_edges(links)
            .groupBy("node")
            .agg(
                F.min(least(node_key, neighbour_key))["name"].alias("label"),
                F.count("*").alias("n_links"),
            )
        )
        levels.append(materialize(labels))
        previous_links = links
        links = materialize(_contract_edges(links, levels[-1]).distinct())
        release(previous_links)
    return _resolve_labels(levels)


def louvain_communities(links: DataFrame, tolerance: float = 5e-3) -> DataFrame:
    """Detect communities and return ``(node, group_id, group_size)``.

    Uses the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with
    the highest modularity gain, and communities become the nodes of the next level. Iterations and
    levels continue while modularity improves by more than ``tolerance``. Unlike plain label
    propagation, this does not let hubs merge the whole graph into one community.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    graph, levels = Graph(links), []
    nodes = graph.nodes
    total_strength = graph.total_strength
    while graph.n_nodes > 0:
        assignments, gain = _optimize_modularity(
            graph, nodes, total_strength, tolerance
        )
        levels.append(assignments)
        if gain <= tolerance:
            break
        coarse_graph = Graph(
            _contract_edges(graph.links, assignments)
            .groupBy("a", "b")
            .agg(_sum("weight"))
        )
        graph.release()
        graph = coarse_graph
        strengths = assignments.groupBy(col("label").alias("node")).agg(
            _sum("strength")
        )
        nodes = materialize(graph.nodes.drop("strength").join(strengths, "node"))
    return _resolve_labels(levels or [nodes.withColumn("label", col("node"))])


def _optimize_modularity(
    graph: Graph, nodes: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run Louvain's local moving phase and return the best assignments and their modularity gain.

    Stops when the potential gain of all moves, or the actual gain over several consecutive
    iterations, is at most ``tolerance``. Simultaneous moves can cancel each other's gains, so the
    fraction of nodes allowed to move is halved whenever modularity drops.
    """
    assignments = best_assignments = nodes.withColumn("label", col("node"))
    scores, move_fraction = [], 1.0
    for iteration in count():
        next_assignments = materialize(
            _move_nodes(graph, assignments, total, iteration, move_fraction)
        )
        score, potential_gain = next_assignments.agg(
            F.sum("score"), F.sum("promise")
        ).first()
        if not scores or score > max(scores):
            release(best_assignments)
            best_assignments = assignments
        else:
            release(assignments)
        if scores and score < scores[-1]:
            move_fraction /= 2
        scores.append(score)
        earlier_scores = scores[:-PASSES_WITHOUT_GAIN]
        if potential_gain <= tolerance or (
            earlier_scores and max(scores) <= max(earlier_scores) + tolerance
        ):
            release(next_assignments)
            return best_assignments, max(scores) - scores[0]
        assignments = next_assignments


def _move_nodes(
    graph: Graph, assignments: DataFrame, total: int, number: int, move_fraction: float
) -> DataFrame:
    """Run iteration ``number``, moving a hash-sampled fraction of nodes to their best ``label``.

    Even iterations only allow moves to larger communities, and odd iterations skip some nodes. Both
    rules stop nodes from swapping communities indefinitely. Ties are broken by hash, since breaking
    them by name would let labels drift along a chain. Each row also includes ``score``, the node's
    modularity contribution before the iteration, and ``promise``, the gain of its best move.
    """
    volumes = materialize(
        assignments.groupBy(col("label").alias("option")).agg(
            F.sum("strength").alias("volume"), F.sum("n_links").alias("reach")
        )
    )
    community_weights = (
        graph.send(assignments).groupBy("neighbour", "label").agg(_sum("weight"))
    )
    candidates = skew_join(
        community_weights.toDF("node", "option", "pull"),
        volumes,
        ["option"],
        weight="reach",
    )
    candidates = skew_join(candidates, assignments, ["node"], weight="n_links")

    strength = col("strength")
    is_current = col("option") == col("label")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    gain = (col("pull") - strength / total * volume_without_node) / total
    tiebreaker = xxhash64(lit(number), "option").alias("lot")
    community = struct("volume", tiebreaker, "option")
    best_moves = candidates.groupBy("node", "n_links", "strength").agg(
        max_by(community, struct(gain, is_current, tiebreaker)).alias("best"),
        F.max(when(is_current, community)).alias("present"),
        F.max(gain).alias("best_score"),
        F.max(when(is_current, gain)).alias("score"),
    )
    larger_only = number % 2 == 0
    sample_value = pmod(F.hash(lit(number), "node"), lit(2**20)) / 2**20
    target = greatest("best", "present") if larger_only else col("best")
    should_move = sample_value < (
        move_fraction if larger_only else move_fraction * FREE_SHARE
    )
    new_community = when(should_move, target).otherwise(col("present"))
    potential_gain = 2 * (col("best_score") - col("score"))
    return best_moves.select(
        "node",
        "n_links",
        "strength",
        new_community["option"].alias("label"),
        "score",
        potential_gain.alias("promise"),
    )

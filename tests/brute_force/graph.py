"""Reference entity co-occurrence network and graph algorithms over ``{(a, b): weight}`` edges."""

from collections import Counter
from itertools import combinations

import numpy as np

from tests.brute_force.cases import ENTITY_KINDS, collection


def build_entity_network(data_dir):
    """Return case counts per entity, and per entity pair that co-occurs in at least two cases."""
    case_entities = [
        sorted(
            f"{kind}:{value}" for kind in ENTITY_KINDS for value in case[kind.lower()]
        )
        for case in collection(data_dir).values()
    ]
    pair_counts = Counter(
        pair for entities in case_entities for pair in combinations(entities, 2)
    )
    entity_counts = Counter(entity for entities in case_entities for entity in entities)
    return entity_counts, {
        pair: count for pair, count in pair_counts.items() if count >= 2
    }


def pagerank(edges):
    """Return ``(node, n_links, score)`` rows by solving the PageRank linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for pair in edges for node in pair})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in edges.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    system = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(node_index), 0.15) / len(node_index))
    return [
        (node, np.count_nonzero(weights[i]), float(scores[i]))
        for node, i in node_index.items()
    ]


def connected_components(edges):
    """Return ``(node, smallest node in its component, component size)`` for each node."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def modularity(edges, community_by_node):
    total_volume = 2 * sum(edges.values())
    volumes = Counter()
    for pair, weight in edges.items():
        for node in pair:
            volumes[community_by_node[node]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in edges.items()
        if community_by_node[a] == community_by_node[b]
    )
    return 2 * internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def greedy_communities(edges):
    """Start from singleton communities and repeatedly merge the pair with the largest modularity gain."""
    total_volume = 2 * sum(edges.values())
    community_by_node = {node: node for pair in edges for node in pair}
    while True:
        volumes, cut_weights = Counter(), Counter()
        for pair, weight in edges.items():
            a, b = sorted(community_by_node[node] for node in pair)
            volumes[a] += weight
            volumes[b] += weight
            cut_weights[a, b] += weight * (a != b)
        gains = [
            (w - volumes[a] * volumes[b] / total_volume, a, b)
            for (a, b), w in cut_weights.items()
        ]
        gain, a, b = max(gains)
        if gain <= 0:
            return community_by_node
        community_by_node = {
            node: a if label == b else label
            for node, label in community_by_node.items()
        }

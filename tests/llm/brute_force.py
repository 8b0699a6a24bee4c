"""Brute-force reference implementations shared by several tests."""

from collections.abc import Callable, Sequence
from itertools import combinations


def min_node_by_component(
    nodes: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the minimum node of its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(nodes, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels

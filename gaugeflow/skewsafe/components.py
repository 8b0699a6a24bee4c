"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2018).

Each node picks the lowest-hash node among itself and its neighbors as its leader, which shrinks the
graph by a constant factor regardless of topology. Neighbors of high-degree nodes are aggregated
map-side, and each level is materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gaugeflow.runtime import MAX_ROWS_PER_TASK, materialize


def connected_components(
    edges: DataFrame, in_task_edges: int | None = None, _level: int = 0
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    An edge is a pair of integer node IDs, ``a`` and ``b``. A component is labeled with the ID of
    one of its nodes. Contraction repeats until at most ``in_task_edges`` edges remain (default:
    ``MAX_ROWS_PER_TASK``).
    """
    normalized_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges = materialize(
        normalized_edges.filter(col("a") != col("b")).distinct(), "edges"
    )
    if edges.count() <= (in_task_edges or MAX_ROWS_PER_TASK.of(edges.sparkSession)):
        return edges.groupBy().applyInArrow(
            _label_components_locally, "node BIGINT, component BIGINT"
        )

    leaders = materialize(_choose_leaders(edges, _level), "leaders")
    contracted_edges = (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
    )
    leader_components = connected_components(
        contracted_edges, in_task_edges, _level + 1
    ).toDF("leader", "component")
    return leaders.join(leader_components, "leader", "left").select(
        "node", coalesce("component", "leader").alias("component")
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("candidate", "hash").alias("leader"))


def _label_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    root = find_component_roots(len(nodes), *np.split(node_indices, 2))
    return pa.table({"node": nodes, "component": nodes[root]})

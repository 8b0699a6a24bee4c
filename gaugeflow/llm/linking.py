"""Connected components of matching nodes within candidate groups, without materializing pairs.

A task compares two nodes only if it has not already connected them, and emits one edge for each
node merged into a component. Large groups are first linked chunk by chunk, with a few anchor nodes
replicated to every chunk. This merges a large set of near-duplicates in linear time. Nodes outside
the group's largest component are then compared to all other members in tiles, so no match is lost.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugeflow.llm.tiles import map_tiles, assign_tiles
from gaugeflow.runtime import Setting, broadcast_if_small, materialize
from gaugeflow.skewsafe.components import connected_components
from gaugeflow.skewsafe.lookup import skew_safe_join

# Takes a tile's payloads and returns a predicate that compares one row to several others by index.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Target number of members per chunk. Each side of a tile has four times as many.
CHUNK_MEMBERS = Setting("spark.gaugeflow.llm.chunkMembers", 128)
# Graphs with more edges than this go through distributed contraction before being labelled.
IN_TASK_EDGES = Setting("spark.gaugeflow.llm.inTaskEdges", 16_384)
_CHUNK_BYTES = 2 << 20
_NUM_ANCHORS = 16


def find_linked_components(members: DataFrame, comparer: Comparer) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``comparer`` matches within any of its groups.

    ``members`` must contain distinct rows of ``group``, ``node`` and ``payload``. Each component is
    identified by one of its nodes.
    """
    chunk_size = CHUNK_MEMBERS.of(members.sparkSession)
    members = materialize(
        members.withColumn("size", octet_length("payload")), "members"
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        _num_chunks(count("*"), F.sum("size"), chunk_size).alias("chunks"),
    )
    large_groups = broadcast_if_small(
        materialize(group_sizes.filter("chunks > 1"), "large-groups")
    )
    chunk_components = _link_tiles(
        _build_anchored_chunks(members, large_groups), comparer
    )
    if large_groups.isEmpty():
        return chunk_components

    labelled = (
        members.join(large_groups, "group", "left_semi")
        .join(chunk_components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
    )
    tile_components = _link_tiles(
        _tile_unlinked_members(labelled, 4 * chunk_size), comparer
    )
    label_mapping = tile_components.toDF("label", "component")
    merged = chunk_components.toDF("node", "label").join(label_mapping, "label", "left")
    newly_linked = tile_components.join(chunk_components, "node", "left_anti")
    components = merged.select(
        "node", coalesce("component", "label").alias("component")
    )
    return materialize(components.unionByName(newly_linked), "classes")


def compute_components(edges: DataFrame) -> DataFrame:
    """Compute and materialize the ``component`` of each ``node`` in an ``a``-``b`` edge list."""
    edge_limit = IN_TASK_EDGES.of(edges.sparkSession)
    return materialize(
        connected_components(edges, in_task_edges=edge_limit), "components"
    )


def relabel_by_min_node(components: DataFrame) -> DataFrame:
    """Relabel each component with its minimum node id."""
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    joined = skew_safe_join(components, min_nodes, ["component"])
    return joined.select("node", col("least").alias("component"))


def _num_chunks(n_members: Column, n_bytes: Column, chunk_size: int) -> Column:
    return least(
        n_members, ceil(greatest(n_members / chunk_size, n_bytes / _CHUNK_BYTES))
    )


def _build_anchored_chunks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    n_members = col("members")
    n_chunks = coalesce("chunks", lit(1))
    n_anchors = least(n_members / n_chunks, lit(_NUM_ANCHORS))
    is_anchor = pmod(xxhash64("node", "group"), n_members) < n_anchors
    assigned_chunk = array(pmod(xxhash64("group", "node"), n_chunks))
    chunk_ids = when(is_anchor, sequence(lit(0), n_chunks - 1)).otherwise(
        assigned_chunk
    )
    return (
        members.join(large_groups, "group", "left")
        .select(
            "group",
            explode(chunk_ids).alias("low"),
            col("node").alias("label"),
            "payload",
        )
        .withColumns({"high": col("low"), "is_high": lit(False)})
    )


def _tile_unlinked_members(labelled: DataFrame, chunk_size: int) -> DataFrame:
    component_sizes = labelled.groupBy("group", "label").agg(
        count("*").alias("members"), F.sum("size").alias("size")
    )
    largest = F.max(struct("members", "size", "label"))
    remaining_totals = (
        F.sum("members") - largest.members,
        F.sum("size") - largest.size,
    )
    layout = component_sizes.groupBy("group").agg(
        largest.label.alias("main"),
        _num_chunks(*remaining_totals, chunk_size).alias("inner_chunks"),
        _num_chunks(largest.members, largest.size, chunk_size).alias("outer_chunks"),
    )
    joined = skew_safe_join(labelled, layout, ["group"])
    return assign_tiles(
        joined.withColumn("is_inner", col("label") != col("main")), "label", "payload"
    )


def _link_tiles(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    return compute_components(
        map_tiles(tiles, partial(_find_spanning_edges, comparer), "a", "b")
    )


def _find_spanning_edges(
    comparer: Comparer, tile: pa.RecordBatch, split: int
) -> tuple[np.ndarray, np.ndarray]:
    is_match = comparer(tile["payload"])
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for row in range(split or len(labels) - 1):
        start = split or row + 1
        other_rows = start + np.flatnonzero(labels[start:] != labels[row])
        if len(other_rows) and len(matches := other_rows[is_match(row, other_rows)]):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return initial_labels[labels != initial_labels], labels[labels != initial_labels]

"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition, and the edges are
relabelled with each node's representative (`leader`). Representatives are chosen in a pseudo-random order that is
reseeded per iteration, so the graph shrinks by a constant factor even if it is one long path (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). As the graph shrinks, Spark coalesces it into fewer
partitions, which speeds up contraction further.

Both sides of every join are reshuffled, which adaptive query execution needs in order to split the skewed
partitions of high-degree nodes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from forecourt.operators.lookup import join_lookup
from forecourt.session import materialize

# Approximate limit on the number of edges a task buffers in memory, regardless of partition size.
EDGES_PER_MERGE = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in `edges` (node, other; both long) with its connected `component`.

    Nodes without an edge to another node are omitted. The label is the id of one of the component's nodes.
    """
    mappings: list[DataFrame] = []
    remaining = _distinct_edges(edges)
    while not remaining.isEmpty():
        mapping = materialize(_choose_representatives(remaining, seed=len(mappings)))
        mappings.append(mapping)
        remaining = _distinct_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(remaining, mapping), mapping
            )
        )

    if not mappings:
        return remaining.toDF("node", "component")
    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labelled = mapping.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def group_stations(stations: DataFrame, edges: DataFrame) -> DataFrame:
    """Group stations (s_id, node) by connected component. Return s_id, group_id (the smallest s_id) and group_size."""
    labelled = join_lookup(
        stations, connected_components(edges), ["node"], "left"
    ).select("s_id", coalesce("component", "node").alias("component"))
    groups = labelled.groupBy("component").agg(
        F.min("s_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["component"]).drop("component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _relabel_and_reverse_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return edges.join(mapping, "node").select(
        col("other").alias("node"), col("leader").alias("other")
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative in its component. Rebalancing splits high-degree nodes across tasks."""
    bidirectional_edges = edges.union(edges.select("other", "node")).hint(
        "rebalance", "node"
    )
    merge_partition = partial(_merge_partition_edges, seed, EDGES_PER_MERGE)
    candidates = bidirectional_edges.mapInArrow(
        merge_partition, "node long, leader long, rank long"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _merge_partition_edges(
    seed: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= limit:
            yield _merge_components(np.hstack(buffer), seed)
            buffer = []
    if buffer:
        yield _merge_components(np.hstack(buffer), seed)


def _merge_components(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node in a 2-by-n edge array to the node with the lowest hash in its component."""
    hashes, first_indices, node_indices = np.unique(
        _hash_nodes(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch({"node": nodes, "leader": nodes[root], "rank": hashes[root]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective 64-bit hash that is deterministic across tasks for a given seed."""
    hashes = nodes.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ) | np.uint64(1):
        hashes = hashes * multiplier
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)

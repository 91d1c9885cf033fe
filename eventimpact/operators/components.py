"""Connected components of a graph with bigint node ids.

Each task first computes the components within its region. What remains is the much smaller graph
of components that cross regions. If that is still too large for a task, it is reduced by randomised
contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), which
removes a constant fraction of the nodes per iteration, on long chains as well as around hubs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.scratch import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, the smallest node id in that component.

    An optional ``region`` column should group nearby edges. It is used for partitioning and only affects performance.
    """
    if "region" not in edges.columns:
        return _compute_components(edges, edges_per_task, seed=0)
    partitioned_edges = edges.hint("rebalance", "region").sortWithinPartitions("region")
    local_labels = materialize(
        _compute_local_components(partitioned_edges, edges_per_task), "local-components"
    )
    labels = local_labels.groupBy("node").agg(F.min("component").alias("component"))
    component_edges = (
        local_labels.withColumnRenamed("component", "a")
        .join(labels.withColumnRenamed("component", "b"), "node")
        .filter("a != b")
    )
    return _relabel(
        labels, _compute_components(component_edges, edges_per_task, seed=0)
    )


def _compute_components(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    edges = materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges"
    )
    if edges.count() <= edges_per_task:
        return _compute_local_components(edges.coalesce(1), edges_per_task)

    # Each node's leader is the lowest-hashing of itself and its neighbours. The hash is reseeded every iteration.
    leaders = materialize(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component")),
        "leaders",
    )
    contracted_edges = (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .selectExpr("leader_a AS a", "leader_b AS b")
        .filter("a != b")
    )
    labels = materialize(
        _relabel(
            leaders, _compute_components(contracted_edges, edges_per_task, seed + 1)
        ),
        "components",
    )
    return _relabel(labels, labels.groupBy("component").agg(F.min("node")))


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Apply an (old, new) ``label_mapping`` to the components, leaving unmapped ones unchanged."""
    joined = labels.join(label_mapping.toDF("component", "_new"), "component", "left")
    return joined.selectExpr("node", "coalesce(_new, component) AS component")


def _compute_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    return edges.select("a", "b").mapInArrow(
        partial(_label_edge_batches, edges_per_task), "node bigint, component bigint"
    )


def _label_edge_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, flushing the buffer whenever it reaches ``limit`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= limit:
            yield _union_find(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find: link roots to smaller neighbours and compress paths until convergence."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.record_batch({"node": nodes, "component": nodes[root]})

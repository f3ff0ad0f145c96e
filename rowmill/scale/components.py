"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration relabels every node as the reachable node with the lowest random priority and updates
the edges to match. Reachability covers all nodes connected within an edge partition, not just
direct neighbours, so long chains contract in a few iterations. The edges of high-degree nodes are
split across partitions like any other edges.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from rowmill.scale.joins import lookup_join
from rowmill.scale.sizing import compute_task_count
from rowmill.sources.scratch import materialize, materialize_with_metric

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds its whole partition in memory (about 60 MB).
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with bigint endpoints ``a``, ``b``.

    Each component is labelled with one of its nodes. Self-loops are ignored.
    """
    mappings = []
    while True:
        distinct = (
            edges.filter("a != b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct()
        )
        edges, edge_count = materialize_with_metric(distinct, count("*"))
        num_tasks = compute_task_count(
            edges.sparkSession, edge_count, edges_per_task, edges_per_task
        )
        mappings.append(
            materialize(_contract_edges(edges, num_tasks, seed=len(mappings)))
        )
        if num_tasks == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels))
    return labels.select("node", "component")


def _contract_edges(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Run one contraction, partitioning by range because nearby ids are most likely connected."""
    priorities = {
        f"{endpoint}_priority": xxhash64(endpoint, lit(seed)) for endpoint in "ab"
    }
    return (
        edges.repartitionByRange(num_tasks, "a", "b")
        .withColumns(priorities)
        .mapInArrow(
            _contract_partition, "node bigint, component bigint, priority bigint"
        )
        .groupBy("node")
        .agg(min_by("component", "priority").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    joined = lookup_join(df, lookup, [column])
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    priorities, first_indices, node_indices = np.unique(
        np.concatenate([edges["a_priority"], edges["b_priority"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
    labels = {"node": nodes, "component": nodes[roots], "priority": priorities[roots]}
    yield pa.record_batch(labels)


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node index from 0 to num_nodes - 1 to the lowest index in its component."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent

"""Distributed connected components.

Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star
centred on its smallest node. The edge count never grows, and a path of n nodes converges in about
log n iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from holdshort.llm.groups import with_group_minimum
from holdshort.llm.workers import Batches, map_batches
from holdshort.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its component.

    `input_edges` has two id columns. Edge direction, duplicate edges, self-loops and edges with a
    null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("node", "root").filter("node != root")
    edges = _contract_partitions(
        valid_edges.selectExpr("bigint(node) AS node", "bigint(root) AS root")
    )
    while not _is_star_forest(edges):
        edges = _contract_partitions(_large_star(edges).repartition("node"))
    return edges


def with_component(
    df: DataFrame, id_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with the smallest id in each row's component; isolated rows get their own id."""
    roots = components.toDF(id_column, output_column)
    return df.join(roots, id_column, "left").withColumn(
        output_column, coalesce(output_column, id_column)
    )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one from each non-root node to its component's smallest node."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[min_reachable_nodes(len(nodes), *endpoint_indices.reshape(2, -1))]
    return nodes[roots != nodes], roots[roots != nodes]


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph numbered from 0."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars; this is small-star when partitioned by node."""

    def contract_partition(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
            yield pa.record_batch(
                list(spanning_stars(*endpoints)), names=["node", "root"]
            )

    return materialize(
        map_batches(edges, contract_partition, "node long, root long"), "components"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_minimum(_symmetrise_edges(edges), ["node"], "other", "smallest")
        .filter("other > node")
        .selectExpr("other AS node", "least(node, smallest) AS root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    not_converged = expr("count(*) > 1 AND min(other) < node AS tangled")
    return (
        not _symmetrise_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("tangled")
        .count()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")

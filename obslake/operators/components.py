"""Connected components, by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from obslake.operators.joins import lookup_join, salted_join
from obslake.sources.scratch import materialize, materialize_with_metric

# Contract the graph until at most this many edges (about 16 MB) remain.
MAX_EDGES_PER_TASK = 1_000_000


def label_in_memory(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0..num_nodes-1 with the minimum node ID in their component, given edges between `src` and `dst`."""
    parent = np.arange(num_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent


def component_labels(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return (*by, node, label) for each node with an edge to another node. Connected nodes share a label.

    `edges` has the bigint columns `node` and `other`, and `by` identifies independent graphs. The label is an arbitrary
    node of the component. Each pass merges every node into its minimum-hash neighbour. This removes a constant fraction
    of the nodes regardless of topology, so even a long chain takes only O(log n) passes.
    """
    by = list(by)
    edges, edge_count = _deduplicate_edges(edges, by)
    mappings = []
    while edge_count > max_edges_per_task:
        mapping = materialize(_find_min_hash_neighbours(edges, by, seed=len(mappings)))
        mappings.append(mapping)
        # Relabel both endpoints: each iteration maps one endpoint, then swaps the two.
        for _ in range(2):
            relabelled = salted_join(edges, mapping, [*by, "node"], spread_by=["other"])
            edges = materialize(
                relabelled.selectExpr(*by, "other AS node", "into AS other")
            )
        edges, edge_count = _deduplicate_edges(edges, by)

    labels = _label_small_graphs(edges, by)
    for mapping in reversed(mappings):
        parent_labels = labels.withColumnRenamed("node", "into")
        joined = salted_join(
            mapping, parent_labels, [*by, "into"], spread_by=["node"], how="left"
        )
        labels = materialize(
            joined.select(*by, "node", coalesce("label", "into").alias("label"))
        )
    return labels


def with_component_aggregates(
    members: DataFrame,
    edges: DataFrame,
    member_col: str,
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Compute `aggregates` per connected component and join them back to each member.

    The `node` column determines a member's component. An isolated node forms its own component.
    """
    by = list(by)
    labelled = lookup_join(
        members,
        component_labels(edges, by),
        [*by, "node"],
        spread_by=[member_col],
        how="left",
    )
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    component_stats = labelled.groupBy(*by, "label").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = lookup_join(
        labelled,
        component_stats,
        [*by, "label"],
        spread_by=[member_col],
        costly_rows=True,
    )
    return joined.select(*by, member_col, *aggregates)


def _deduplicate_edges(edges: DataFrame, by: list[str]) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate undirected edges, and return the materialized edges and their count."""
    canonical = edges.where("node != other").selectExpr(
        *by, "least(node, other) node", "greatest(node, other) other"
    )
    return materialize_with_metric(canonical.distinct(), count("*"))


def _find_min_hash_neighbours(edges: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Return (*by, node, into), where `into` has the minimum hash among the node and its neighbours."""

    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        *by, min_hash_node.alias("into"), explode(array("node", "other")).alias("end")
    )
    return candidates.groupBy(*by, col("end").alias("node")).agg(
        min_by("into", hash_node("into")).alias("into")
    )


def _label_small_graphs(edges: DataFrame, by: list[str]) -> DataFrame:
    """Label connected components in memory. Each graph's edges must fit in a single task."""

    def label_graph(graph: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [graph["node"].to_numpy(), graph["other"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        labels = nodes[label_in_memory(len(nodes), *np.split(node_indices, 2))]
        graph_key = {name: pa.repeat(graph[name][0], len(nodes)) for name in by}
        return pa.table(graph_key | {"node": nodes, "label": labels})

    return edges.groupBy(*by).applyInArrow(
        label_graph, edges.withColumnRenamed("other", "label").schema
    )

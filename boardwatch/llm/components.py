"""Connected components, computed within a single task or across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.tables import materialize_compact
from boardwatch.operators.graph import connected_components
from boardwatch.operators.joins import fits_broadcast


class Forest:
    """Vectorized union-find. `roots` maps each node to the smallest node in its tree."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Add edges and return the indices of those that merged two trees, which form no cycle."""
        pending = np.arange(len(left))
        tree_edges = [np.empty(0, np.int64)]
        while len(
            pending := pending[self.roots[left[pending]] != self.roots[right[pending]]]
        ):
            endpoint_roots = self.roots[left[pending]], self.roots[right[pending]]
            min_roots = np.minimum(*endpoint_roots)
            max_roots = np.maximum(*endpoint_roots)
            np.minimum.at(self.roots, max_roots, min_roots)
            merged = np.flatnonzero(self.roots[max_roots] == min_roots)
            tree_edges.append(
                pending[merged[np.unique(max_roots[merged], return_index=True)[1]]]
            )
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
        return np.concatenate(tree_edges)


def numbered(df: DataFrame) -> DataFrame:
    """Assign each row a unique `node` ID and materialize the result."""
    return materialize_compact(df.withColumn("node", F.monotonically_increasing_id()))


def components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a materialized edge list (`src`, `dst`) with its `component`.

    A component is identified by one of its nodes. If the edges' measured size is within the
    broadcast threshold, union-find runs in a single task, avoiding a dozen shuffles of a small
    table. Otherwise, edges are contracted across the cluster.
    """
    edges_df = edges_df.select("src", "dst")
    if fits_broadcast(edges_df):
        return materialize_compact(
            edges_df.coalesce(1).mapInArrow(
                _find_local_components, "node long, component long"
            )
        )
    return materialize_compact(connected_components(edges_df))


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_min(
    nodes_df: DataFrame, components_df: DataFrame, column: str
) -> DataFrame:
    """Add the per-component minimum of `column` as `least`, dropping isolated nodes."""
    members_df = materialize_compact(nodes_df.join(components_df, "node"))
    component_min_df = materialize_compact(
        members_df.groupBy("component").agg(F.min(column).alias("least"))
    )
    return members_df.join(component_min_df, "component").drop("component")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        forest = Forest(len(nodes))
        forest.link(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[forest.roots]})

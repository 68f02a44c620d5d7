"""Exact near-duplicate search over embeddings, by dual-tree traversal of a distributed cover tree.

Identical vectors are deduplicated into one point. The top level of the tree is a bounded set of
cells, each a ball around a sampled centre, and cell pairs are pruned by their covering radii. Every
cell is split into subtrees of bounded size regardless of skew, and the subtrees of the remaining
cell pairs are traversed pairwise.

No pair is ever missed. Pruning depends on the data: well-separated clusters are never compared,
but the cost is quadratic if the vectors are spread uniformly over many dimensions.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from boardwatch.llm import cover_tree
from boardwatch.llm.components import Forest, components, numbered, with_component_min
from boardwatch.llm.tables import materialize_compact
from boardwatch.llm.vectors import (
    as_matrix,
    to_unit_vectors,
    select_ids_and_vectors,
    to_scaled_float64,
    l2_norms,
    to_single_row,
)
from boardwatch.session import materialize_as_parquet

TREE_POINTS = 8_192

# Limit how much data is collected and broadcast for the top level of the tree.
_MAX_CELLS = 1_024
_SAMPLE_PER_CELL = 8


def link_similar_vectors(
    embeddings: DataFrame, min_cosine: float, tree_points: int = TREE_POINTS
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked),
    `component_id` (the smallest id in its connected component) and `kept` (whether that is its own
    id). Tasks emit counts and spanning forests, so duplicates are never enumerated pairwise.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Vectors of different dimensions are never linked. Every row counts as a separate vector, even if
    its id is null or duplicated; null ids sort last. Other columns are ignored, and an empty table
    returns no rows.
    """

    def summarise_links(trees: pa.Table) -> pa.Table:
        pair = _SubtreePair(trees, min_cosine)
        nodes = pair.column("node")
        copies = pair.column("copies")
        link_counts = np.zeros(len(nodes), np.int64)
        forest = Forest(len(nodes))
        for rows, columns, _, is_linked in pair.tiles():
            link_counts[rows] += is_linked @ copies[columns]
            link_counts[columns] += copies[rows] @ is_linked
            roots_differ = forest.roots[rows, None] != forest.roots[columns]
            row_indices, col_indices = np.nonzero(is_linked & roots_differ)
            forest.link(rows[row_indices], columns[col_indices])
        summary = pa.table(
            {"src": nodes, "dst": nodes[forest.roots], "links": link_counts}
        )
        return summary.filter(link_counts > 0)

    rows = select_ids_and_vectors(embeddings)
    points = _points(rows)
    subtree_pairs = _group_subtree_pairs(points, min_cosine, tree_points)
    edges = materialize_compact(
        subtree_pairs.applyInArrow(summarise_links, "src long, dst long, links long")
    )
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    component_ids = with_component_min(
        points.select("node", "first_id"), components(edges), "first_id"
    )
    by_vector = (
        points.join(degrees, "node", "left")
        .join(component_ids.drop("first_id"), "node", "left")
        .select(
            "embedding",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "first_id").alias("least"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return rows.join(materialize_compact(by_vector), "embedding", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame, min_cosine: float, tree_points: int = TREE_POINTS
) -> DataFrame:
    """Return each pair of distinct vectors linked by `link_similar_vectors` exactly once.

    The columns are `vec_id`, `other_id` and `cosine`. Identical vectors are represented by their
    smallest id.
    """

    def list_pairs(trees: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _SubtreePair(pa.Table.from_batches(list(trees)), min_cosine)
        ids = pair.trees["first_id"].combine_chunks().flatten()
        for rows, columns, cosines, is_linked in pair.tiles():
            row_indices, col_indices = np.nonzero(is_linked)
            endpoints = {
                "one": ids.take(rows[row_indices]),
                "other": ids.take(columns[col_indices]),
            }
            yield pa.record_batch(endpoints | {"cosine": cosines[is_linked]})

    subtree_pairs = _group_subtree_pairs(
        _points(select_ids_and_vectors(embeddings)), min_cosine, tree_points
    )
    return subtree_pairs.applyInArrow(
        list_pairs, "one long, other long, cosine double"
    ).select(
        F.least("one", "other").alias("vec_id"),
        F.greatest("one", "other").alias("other_id"),
        "cosine",
    )


class _SubtreePair:
    """Two subtrees to compare, or one to compare with itself. Points are indexed consecutively."""

    def __init__(self, trees: pa.Table, min_cosine: float):
        self.trees, self._min_cosine = trees, min_cosine

    def column(self, name: str) -> np.ndarray:
        return self.trees[name].combine_chunks().flatten().to_numpy()

    def tiles(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, columns, cosines, link mask) per tile. Each link appears exactly once."""
        depths = self.column("depth")
        vectors = to_scaled_float64(self.column("embedding").reshape(len(depths), -1))
        norms = l2_norms(vectors)
        points = to_unit_vectors(vectors)
        max_distance = _cosine_to_distance(self._min_cosine)
        right_start = np.flatnonzero(depths == 0)[-1]
        right = cover_tree.CoverTree(
            points[right_start:], depths[right_start:], max_distance
        )
        left = (
            cover_tree.CoverTree(
                points[:right_start], depths[:right_start], max_distance
            )
            if right_start
            else right
        )
        for rows, columns in left.close_tiles(right):
            columns = columns + right_start
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            yield rows, columns, cosines, (cosines >= self._min_cosine) & (
                rows[:, None] < columns
            )


def _cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _points(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors into `node`, `embedding`, `first_id` and the number of `copies`."""
    by_embedding = df.filter(F.col("embedding").isNotNull()).groupBy("embedding")
    return numbered(
        by_embedding.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
    )


def _group_subtree_pairs(
    points: DataFrame, min_cosine: float, tree_points: int
) -> GroupedData:
    """Group subtrees, one per row, so each group holds the one or two to traverse together."""
    dimension = F.array_size("embedding")
    trees_by_dimension = [
        _replicate_subtrees(
            points.filter(dimension == length),
            count,
            _cosine_to_distance(min_cosine),
            tree_points,
        )
        for length, count in points.groupBy(dimension).count().collect() or [(0, 0)]
    ]
    labelled = [
        trees.withColumn("space", F.lit(space))
        for space, trees in enumerate(trees_by_dimension)
    ]
    return reduce(DataFrame.union, labelled).groupBy(
        "space", "lower_tree", "upper_tree"
    )


def _replicate_subtrees(
    points: DataFrame, count: int, max_distance: float, tree_points: int
) -> DataFrame:
    """Build subtrees of same-dimension vectors, replicating each once per candidate partner."""
    centres = _select_farthest_centres(
        points, min(math.ceil(count / tree_points), _MAX_CELLS)
    )
    tolerance = cover_tree.rounding_error_bound(centres.shape[1])

    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        cosines = to_unit_vectors(as_matrix(vectors)) @ centres.T
        fields = [cosines.argmax(axis=1), cosines.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["cell", "cosine"])

    nearest_cell = F.arrow_udf(
        find_nearest_centre, "struct<cell: long, cosine: float>"
    )("embedding")
    assigned_points = materialize_as_parquet(
        points.withColumn("home", nearest_cell).select(*points.columns, "home.*")
    )
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, size, cosine in (
        assigned_points.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect()
    ):
        sizes[cell], radii[cell] = size, _cosine_to_distance(cosine - tolerance)

    # Subtree ids are consecutive within a cell.
    tree_counts = -(-sizes // tree_points)
    first_tree_ids = np.cumsum(tree_counts) - tree_counts
    centre_distances = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T + tolerance), 0))
    cells, partner_cells = np.nonzero(
        (centre_distances <= max_distance + radii[:, None] + radii) & (tree_counts > 0)
    )
    partners = pa.table(
        {
            "cell": cells,
            "first": first_tree_ids[partner_cells],
            "trees": tree_counts[partner_cells],
        }
    )

    cell = F.col("cell").cast("int")
    tree_id = F.lit(first_tree_ids)[cell] + F.pmod(
        F.xxhash64("embedding"), F.lit(tree_counts)[cell]
    )
    partner_id = F.explode(F.sequence("first", F.col("first") + F.col("trees") - 1))
    return (
        _build_subtrees(assigned_points.withColumn("tree", tree_id), max_distance)
        .join(F.broadcast(points.sparkSession.createDataFrame(partners)), "cell")
        .withColumn("partner", partner_id)
        .withColumn("lower_tree", F.least("tree", "partner"))
        .withColumn("upper_tree", F.greatest("tree", "partner"))
    )


def _select_farthest_centres(points: DataFrame, count: int) -> np.ndarray:
    """Select `count` unit vectors from a bounded sample by farthest-first traversal."""
    if not count:
        return np.empty((0, 0), np.float32)
    hash_ordered = points.select("embedding").orderBy(F.xxhash64("embedding"))
    sample = to_unit_vectors(
        as_matrix(hash_ordered.limit(_SAMPLE_PER_CELL * count).toArrow()["embedding"])
    )
    centre_indices = []
    max_cosines = np.full(len(sample), -2.0)
    for _ in range(count):
        centre_indices.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, sample @ sample[centre_indices[-1]])
    return sample[centre_indices]


def _build_subtrees(assigned_points: DataFrame, max_distance: float) -> DataFrame:
    """Return one row per `cell` and `tree`, with the point columns as flat arrays in tree order."""

    def build_subtree(points: pa.Table) -> pa.Table:
        vectors = as_matrix(points["embedding"])
        order, depths = cover_tree.build_tree(to_unit_vectors(vectors), max_distance)
        passthrough = {
            name: points[name].take(order) for name in ("node", "first_id", "copies")
        }
        arrays = to_single_row(embedding=vectors[order], depth=depths, **passthrough)
        return pa.table({name: points[name][:1] for name in ("cell", "tree")} | arrays)

    schema = f"""cell long, tree long, embedding {dict(assigned_points.dtypes)["embedding"]},
        depth array<int>, node array<long>, first_id array<long>, copies array<long>"""
    return assigned_points.groupBy("tree").applyInArrow(build_subtree, schema)

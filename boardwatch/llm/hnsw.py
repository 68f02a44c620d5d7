"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over unit vectors.

Points are assumed to be in random order, so each layer can be a prefix of the one below it. Each
layer is a matrix with one row of neighbour indices per point, padded with -1.
"""

from __future__ import annotations

import numpy as np

from boardwatch.llm.arrays import concat_ranges, find_run_offsets

_BLOCK_SIZE = 256


def build_layers(points: np.ndarray, n_links: int, beam: int) -> list[np.ndarray]:
    """Build the layers bottom-up, each with `1 / n_links` of the points in the layer below.

    Each point is linked bidirectionally to `n_links` of its `beam` nearest preceding points. These
    are found by matrix multiplication, which is faster than a graph search within a shard.
    """
    layers, size = [], len(points)
    while size:
        layers.append(_build_layer(points[:size], n_links, beam))
        size //= n_links
    return layers


def search(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Search top-down for each query's `beam` approximate nearest neighbours, padded with -1."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:0:-1]:
        entry_points = _search_layer(points, layer, queries, entry_points, beam=1)
    return _search_layer(points, layers[0], queries, entry_points, beam)


def _build_layer(points: np.ndarray, n_links: int, beam: int) -> np.ndarray:
    out_links = np.full((len(points), n_links), -1, np.int32)
    for start in range(0, len(points), _BLOCK_SIZE):
        block = np.arange(start, min(start + _BLOCK_SIZE, len(points)))
        cosines = points[block] @ points[: block[-1] + 1].T
        cosines[:, start:][block[:, None] <= block] = -np.inf
        nearest = _top_k_indices(cosines, beam)
        out_links[block] = _select_diverse_neighbours(
            points, block, np.where(nearest < block[:, None], nearest, -1), n_links
        )

    # Adding reverse links can exceed a point's maximum degree, so select its neighbours again.
    later_points, slot = np.nonzero(out_links >= 0)
    earlier_points = out_links[later_points, slot]
    similarities = np.einsum("pd,pld->pl", points, points[out_links])[
        later_points, slot
    ]
    sources = np.concatenate([later_points, earlier_points])
    targets = np.concatenate([earlier_points, later_points])
    order = np.lexsort((-np.tile(similarities, 2), sources))
    ranks = concat_ranges(0, np.diff(find_run_offsets(sources[order])))
    order = order[ranks < beam]
    ranks = ranks[ranks < beam]
    candidates = np.full((len(points), beam), -1, np.int32)
    candidates[sources[order], ranks] = targets[order]
    layer = np.empty((len(points), 2 * n_links), np.int32)
    for start in range(0, len(points), _BLOCK_SIZE):
        block = np.arange(start, min(start + _BLOCK_SIZE, len(points)))
        layer[block] = _select_diverse_neighbours(
            points, block, candidates[block], 2 * n_links
        )
    return layer


def _select_diverse_neighbours(
    points: np.ndarray, block: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select neighbours in diverse directions to keep clusters connected to each other.

    A candidate is pruned if it is closer to an already selected neighbour than to the point itself.
    Any remaining slots are filled with the nearest pruned candidates.
    """
    cosines = _cosine_similarities(points, candidates, points[block])
    order = np.argsort(-cosines, axis=1)[
        :, : max((candidates >= 0).sum(axis=1).max(), 1)
    ]
    candidates, cosines = (
        np.take_along_axis(array, order, 1) for array in (candidates, cosines)
    )
    vectors = points[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    selected = np.take_along_axis(
        candidates, np.argsort(is_pruned, axis=1, kind="stable"), 1
    )
    return np.pad(selected, ((0, 0), (0, max_degree)), constant_values=-1)[
        :, :max_degree
    ]


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search of one layer, vectorised across all queries."""
    nearest = np.full((len(queries), beam), -1, np.int32)
    scores = np.full(nearest.shape, -np.inf, np.float32)
    is_expanded = np.ones(nearest.shape, bool)
    # The extra last column marks the padding index (-1) as visited.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        rows = active[:, None]
        unvisited = np.where(visited[rows, frontier], -1, frontier)
        visited[rows, frontier] = True
        merged_scores = np.hstack(
            [scores[active], _cosine_similarities(points, unvisited, queries[active])]
        )
        top_k = np.arange(len(active))[:, None], _top_k_indices(merged_scores, beam)
        scores[active] = merged_scores[top_k]
        nearest[active] = np.hstack([nearest[active], unvisited])[top_k]
        is_expanded[active] = np.hstack([is_expanded[active], unvisited < 0])[top_k]

        active = active[~is_expanded[active].all(axis=1)]
        next_slot = np.where(is_expanded[active], -np.inf, scores[active]).argmax(
            axis=1
        )
        is_expanded[active, next_slot] = True
        frontier = layer[nearest[active, next_slot]]
    return nearest


def _cosine_similarities(
    points: np.ndarray, candidates: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of `candidates`, or -inf for padding."""
    return np.where(
        candidates < 0,
        -np.inf,
        np.matmul(points[candidates], queries[:, :, None])[:, :, 0],
    )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's `count` highest scores, in arbitrary order."""
    count = min(count, scores.shape[1])
    return np.argpartition(scores, -count, axis=1)[:, -count:]

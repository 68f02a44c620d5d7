"""Cover tree over unit vectors (Beygelzimer, Kakade and Langford, 2006) with dual-tree traversal.

Level 0 is a single root node covering the sphere. Each subsequent level covers every parent node
with balls of half the radius, and the first child inherits the parent's centre. The leaf level has
one node per point. Points are ordered so that each node's points follow its centre, which lets the
tree be encoded as one `depth` per point: the first level at which that point is a centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from boardwatch.llm.arrays import offsets_to_parent_indices, concat_ranges

# Number of nodes compared against all their candidates in a single matrix multiplication.
_TILE_SIZE = 128


def rounding_error_bound(dimension: int) -> float:
    """Return an upper bound on the float32 error in a dot product of unit vectors or balls."""
    return (dimension + 64) * 2.0**-22


def build_tree(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the point order and depths of a tree for finding pairs within distance `reach`."""
    radii = [radius for radius in 0.5 ** np.arange(12) if 2 * radius > reach]
    order = np.arange(len(points))
    depths = np.full(len(points), len(radii) + 1, np.int32)
    depths[0] = 0
    for level, radius in enumerate(radii, start=1):
        bounds = np.append(np.flatnonzero(depths < level), len(points))
        for node in np.flatnonzero(np.diff(bounds) > 1):
            members = slice(bounds[node], bounds[node + 1])
            centres = _greedy_cover(points[order[members]], radius)
            by_centre = np.argsort(centres, kind="stable")
            order[members] = order[members][by_centre]
            depths[
                members.start + np.flatnonzero(centres[by_centre] == by_centre)[1:]
            ] = level
    return order, depths


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first earlier centre within `radius`, or make it a new centre."""
    centres = np.arange(len(points))
    is_unassigned = np.ones(len(points), bool)
    while len(candidates := np.flatnonzero(is_unassigned)[:_TILE_SIZE]):
        start = candidates[0]
        coverage = points[candidates] @ points[start:].T >= np.float32(
            1 - radius**2 / 2
        )
        for point, is_covered in zip(candidates, coverage):
            if is_unassigned[point]:
                assigned = start + np.flatnonzero(is_covered & is_unassigned[start:])
                centres[assigned] = point
                is_unassigned[assigned] = is_unassigned[point] = False
    return centres


class CoverTree:
    """Index over ordered points and their depths for finding pairs within distance `reach`.

    Two nodes can contain such a pair only if their centres are at most `reach` plus both covering
    radii apart. With `s = radius + reach / 2`, this becomes `a.b + s_a s_b + s_a^2 / 2 +
    s_b^2 / 2 >= 1`, a dot product of the centres augmented with three extra components each.
    """

    def __init__(self, points: np.ndarray, depths: np.ndarray, reach: float):
        self._slack = rounding_error_bound(points.shape[1])
        self._bounds = []
        self._as_left = []
        self._as_right = []
        for level in range(depths.max() + 1):
            bounds = np.append(np.flatnonzero(depths <= level), len(points))
            centres = points[bounds[:-1]]
            distances = np.linalg.norm(
                points - centres[offsets_to_parent_indices(bounds)], axis=1
            )
            padded_radii = np.maximum.reduceat(distances, bounds[:-1]) + np.float32(
                reach / 2
            )
            half_squares = padded_radii**2 / 2
            ones = np.ones_like(padded_radii)
            self._bounds.append(bounds)
            self._as_left.append(
                np.column_stack([centres, padded_radii, half_squares, ones])
            )
            self._as_right.append(
                np.column_stack([centres, padded_radii, ones, half_squares])
            )

    def close_tiles(self, other: CoverTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a dual-tree traversal and yield the tiles of points that were not pruned.

        Every pair within `reach` appears in exactly one tile. For a self-join, this is guaranteed
        only for pairs whose first point precedes the second.
        """
        leaf_level = max(len(self._bounds), len(other._bounds)) - 1
        stack = [(0, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            level, left_nodes, right_nodes = stack.pop()
            left_level = self._level(level)
            right_level = other._level(level)
            left_starts = self._bounds[left_level]
            right_bounds = other._bounds[right_level]
            right_balls = other._as_right[right_level][right_nodes]
            right_ends = right_bounds[right_nodes + 1]
            for tile_start in range(0, len(left_nodes), _TILE_SIZE):
                rows = left_nodes[tile_start : tile_start + _TILE_SIZE]
                n_skipped = (
                    np.searchsorted(right_ends, left_starts[rows[0]])
                    if other is self
                    else 0
                )
                products = self._as_left[left_level][rows] @ right_balls[n_skipped:].T
                is_candidate = products >= np.float32(1 - self._slack)
                rows = rows[is_candidate.any(axis=1)]
                columns = right_nodes[n_skipped:][is_candidate.any(axis=0)]
                if len(rows) and level == leaf_level:
                    yield rows, columns
                elif len(rows):
                    children = self._children(level, rows), other._children(
                        level, columns
                    )
                    stack.append((level + 1, *children))

    def _level(self, level: int) -> int:
        """Clamp `level` to this tree's leaf level."""
        return min(level, len(self._bounds) - 1)

    def _children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        bounds, child_bounds = (
            self._bounds[self._level(depth)] for depth in (level, level + 1)
        )
        starts, ends = (
            np.searchsorted(child_bounds, bounds[indices])
            for indices in (nodes, nodes + 1)
        )
        return concat_ranges(starts, ends - starts)

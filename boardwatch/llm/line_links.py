"""Connect similar lines within each group in a task, without enumerating all similar pairs.

A line's sketch is a bitmap with one bit set per word occurrence, including repeats. A bit set in
only one of two sketches implies a word edit, so sketches prune most pairs with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from boardwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_by_budget,
)
from boardwatch.llm.components import Forest

# Sketch widths are measured in 64-bit parts.
_MIN_WIDTH = 2
_MAX_WIDTH = 512
_PARTS_PER_BATCH = 2**19

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sketch(
    sizes: np.ndarray,
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    bits_per_word: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line sketches as flat 64-bit parts and offsets. Each width is a power of two.

    Args:
        word_hashes, word_counts: The hash and occurrence count of each distinct word, per line.
    """
    min_widths = np.clip(bits_per_word * sizes / 64, _MIN_WIDTH, _MAX_WIDTH)
    widths = 2 ** np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bit_positions = concat_ranges(word_hashes, word_counts) & np.repeat(
        64 * widths - 1, sizes
    )
    bits = np.zeros(64 * offsets[-1], bool)
    bits[bit_positions + np.repeat(64 * offsets[:-1], sizes)] = True
    return np.packbits(bits).view(np.uint64), offsets


class LineSketches:
    """Line `sizes` and bitmap sketches. Each pair is compared at the smaller of its `widths`."""

    def __init__(self, sizes: np.ndarray, parts: np.ndarray, offsets: np.ndarray):
        self.sizes, self.widths = sizes, np.diff(offsets)
        order = np.argsort(-self.widths, kind="stable")
        self._rows, self._folds = np.argsort(order), {}
        width = int(self.widths.max())
        table = np.empty((0, 2 * width), np.uint64)
        while width >= self.widths.min():
            unfolded = parts[
                offsets[:-1][self.widths == width, None] + np.arange(width)
            ]
            table = np.vstack([table[:, :width] | table[:, width:], unfolded])
            self._folds[width] = table, sizes[order[: len(table)]] - _popcount_rows(
                table
            )
            width //= 2

    def may_link(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask that includes every sufficiently similar pair, with few false positives."""
        widths = np.minimum(self.widths[left], self.widths[right])
        max_overlap = np.zeros(len(left), np.int64)
        for width, (table, collisions) in self._folds.items():
            pairs = np.flatnonzero(widths == width)
            left_rows = self._rows[left[pairs]]
            right_rows = self._rows[right[pairs]]
            common = _popcount_rows(
                table.take(left_rows, axis=0) & table.take(right_rows, axis=0)
            )
            max_overlap[pairs] = common + np.minimum(
                collisions[left_rows], collisions[right_rows]
            )
        return 100 * max_overlap >= min_percent * np.maximum(
            self.sizes[left], self.sizes[right]
        )


def find_spanning_links(
    members: pa.Table,
    sketches: LineSketches,
    max_sizes: np.ndarray,
    min_percent: int,
    verify: PairPredicate | None = None,
) -> pa.Table:
    """Return a spanning forest of the matching pairs: at most one link (`src`, `dst`) per node.

    Each round samples pivot lines outside a group's largest component, compares them with the rest
    of the group and removes them, until one component remains. Large clusters of near duplicates
    therefore need few comparisons per line.

    Args:
        members: The `group` and `node` of each line. Lines sharing a node are already connected.
        max_sizes: For each line, the maximum size of a matching line.
        verify: An additional check for pairs that pass the sketch filter.
    """
    node_ids, nodes = np.unique(members["node"].to_numpy(), return_inverse=True)
    groups = np.unique(members["group"].to_numpy(), return_inverse=True)[1] << 32
    forest = Forest(len(node_ids))
    sizes = sketches.sizes

    def iter_candidates(
        lines: np.ndarray, is_pivot: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        keys = groups[lines] | sizes[lines]
        pivot_idx = np.flatnonzero(is_pivot)
        pivots = lines[is_pivot]
        starts = np.searchsorted(
            keys, groups[pivots] | min_percent * sizes[pivots] // 100
        )
        counts = (
            np.searchsorted(keys, groups[pivots] + max_sizes[pivots], "right") - starts
        )
        for chunk in slice_by_budget(
            counts * sketches.widths[pivots], _PARTS_PER_BATCH
        ):
            left_idx = np.repeat(pivot_idx[chunk], counts[chunk])
            right_idx = concat_ranges(starts[chunk], counts[chunk])
            dedup_mask = (left_idx < right_idx) | ~is_pivot[right_idx]
            left = lines[left_idx[dedup_mask]]
            right = lines[right_idx[dedup_mask]]
            is_candidate = forest.roots[nodes[left]] != forest.roots[nodes[right]]
            is_candidate &= sizes[left] <= max_sizes[right]
            left = left[is_candidate]
            right = right[is_candidate]
            passes_filter = sketches.may_link(left, right, min_percent)
            yield left[passes_filter], right[passes_filter]

    pending = np.argsort(groups | sizes)
    sample_size = 1
    while len(pending):
        is_unresolved, is_outside = _classify_components(
            groups[pending] | forest.roots[nodes[pending]]
        )
        pending = pending[is_unresolved]
        outside_idx = np.flatnonzero(is_outside[is_unresolved])
        is_pivot = np.zeros(len(pending), bool)
        is_pivot[outside_idx] = _sample_per_key(
            groups[pending[outside_idx]], sample_size
        )
        for left, right in iter_candidates(pending, is_pivot):
            if verify is None:
                forest.link(nodes[left], nodes[right])
            else:
                _link_verified_pairs(forest, nodes, left, right, verify)
        pending = pending[~is_pivot]
        sample_size = 2 * sample_size
    linked = np.flatnonzero(forest.roots != np.arange(len(node_ids)))
    return pa.table({"src": node_ids[linked], "dst": node_ids[forest.roots[linked]]})


def _link_verified_pairs(
    forest: Forest,
    nodes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    verify: PairPredicate,
) -> None:
    """Verify growing samples per component pair until a candidate links them or none remain."""
    sample_size = 1
    while len(left):
        left_roots = forest.roots[nodes[left]]
        right_roots = forest.roots[nodes[right]]
        unlinked = left_roots != right_roots
        left, right = left[unlinked], right[unlinked]
        sampled = _sample_per_key(
            left_roots[unlinked] << 32 | right_roots[unlinked], sample_size
        )
        verified = np.flatnonzero(sampled)[verify(left[sampled], right[sampled])]
        forest.link(nodes[left[verified]], nodes[right[verified]])
        left = left[~sampled]
        right = right[~sampled]
        sample_size = 16 * sample_size


def _classify_components(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over packed (group, root) keys.

    The first marks keys whose group has multiple components. The second marks keys outside their
    group's largest component.
    """
    distinct, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    offsets = find_run_offsets(distinct >> 32)
    is_outside = np.ones(len(distinct), bool)
    is_outside[np.lexsort((counts, distinct >> 32))[offsets[1:] - 1]] = False
    return (
        np.repeat(np.diff(offsets) > 1, np.diff(offsets))[inverse],
        is_outside[inverse],
    )


def _sample_per_key(keys: np.ndarray, sample_size: int) -> np.ndarray:
    """Return a mask selecting up to `sample_size` pseudorandom positions per key."""
    order = np.lexsort(
        (mix64(np.arange(len(keys), dtype=np.uint64)).astype(np.uint16), keys)
    )
    mask = np.empty(len(keys), bool)
    mask[order] = concat_ranges(0, np.diff(find_run_offsets(keys[order]))) < sample_size
    return mask


def _popcount_rows(table: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(table), dtype=np.int64)

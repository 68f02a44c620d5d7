"""Word-level edit similarity between lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from boardwatch.llm.arrays import slice_by_budget

# Rows per stripe. The distance matrix is computed one stripe at a time to bound memory use.
_STRIPE = 2_048

# Most similar lines align within this distance of the matrix diagonal, regardless of length.
_NARROW_BAND = 128

# Pairs are compared in vectorised batches when there are enough of them to amortise the overhead.
_WORDS_PER_BATCH = 2**18
_MIN_PAIRS_PER_STRIPE = 16
_MAX_STRIPES = 12


def are_similar(
    words: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Evaluate `is_similar` for many line pairs, given word ids `words` and line `offsets`."""
    is_left_longer = (
        offsets[left + 1] - offsets[left] >= offsets[right + 1] - offsets[right]
    )
    longer = np.where(is_left_longer, left, right)
    shorter = np.where(is_left_longer, right, left)
    max_lengths = offsets[longer + 1] - offsets[longer]
    results = np.zeros(len(left), bool)
    stripe_counts = -(-max_lengths // 64)
    for n_stripes in np.unique(stripe_counts):
        pairs = np.flatnonzero(stripe_counts == n_stripes)
        if (
            n_stripes <= _MAX_STRIPES
            and len(pairs) >= _MIN_PAIRS_PER_STRIPE * n_stripes
        ):
            for batch in (
                pairs[chunk]
                for chunk in slice_by_budget(
                    64 * stripe_counts[pairs], _WORDS_PER_BATCH
                )
            ):
                distances = _batch_edit_distances(
                    words, offsets, longer[batch], shorter[batch]
                )
                results[batch] = (
                    distances <= (100 - min_percent) * max_lengths[batch] // 100
                )
            continue
        for pair in pairs:
            lines = (
                words[offsets[line] : offsets[line + 1]]
                for line in (left[pair], right[pair])
            )
            results[pair] = is_similar(*(line.tolist() for line in lines), min_percent)
    return results


def is_similar(left: Sequence, right: Sequence, min_percent: int) -> bool:
    """Return whether `1 - edit distance / longer length` is at least `min_percent` percent."""
    max_distance = (100 - min_percent) * max(len(left), len(right)) // 100
    if abs(len(left) - len(right)) > max_distance:
        return False
    bands = sorted({min(max_distance, _NARROW_BAND), max_distance})
    return any(edit_distance(left, right, band) <= max_distance for band in bands)


def edit_distance(left: Sequence, right: Sequence, band: int) -> int:
    """Return the Levenshtein distance if it is at most `band`, otherwise an upper bound on it."""
    deltas = [1] * len(right)
    for start in range(0, len(left), _STRIPE):
        window = slice(max(start - band, 0), start + _STRIPE + band)
        deltas[window] = _compute_last_row_deltas(
            left[start : start + _STRIPE], right[window], deltas[window]
        )
    return len(left) + sum(deltas)


def _compute_last_row_deltas(
    stripe: Sequence, right: Sequence, deltas: list[int]
) -> Iterator[int]:
    """Yield the horizontal deltas of a stripe's last row, given those of the row above the stripe.

    Uses the bit-parallel algorithm of Myers (1999). Each column is stored as two bit vectors,
    `vp` and `vn`, marking its positive and negative vertical deltas. `hp` and `hn` are the
    horizontal equivalents, and `d0` marks zero diagonal deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(stripe):
        match_masks[word] |= 1 << position
    column_mask = (1 << len(stripe)) - 1
    last_bit = len(stripe) - 1
    vp, vn = column_mask, 0
    for word, delta in zip(right, deltas):
        x = match_masks.get(word, 0) | vn | (delta < 0)
        d0 = ((x & vp) + vp ^ vp) | x
        hp, hn = vn | ~(d0 | vp), vp & d0
        yield (hp >> last_bit & 1) - (hn >> last_bit & 1)
        hp = hp << 1 | (delta > 0)
        hn = hn << 1 | (delta < 0)
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask


def _batch_edit_distances(
    words: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute edit distances for many pairs with a vectorised `_compute_last_row_deltas`.

    All `left` lines must span the same number of 64-word stripes.
    """
    left_lengths = offsets[left + 1] - offsets[left]
    right_lengths = offsets[right + 1] - offsets[right]
    positions = np.arange(right_lengths.max())[:, None]
    columns = words.take(offsets[right] + positions, mode="clip")
    hp_carries = np.ones(columns.shape, np.uint64)
    hn_carries = np.zeros(columns.shape, np.uint64)
    for start in range(0, left_lengths.max(), 64):
        stripe = words.take(
            offsets[left, None] + np.arange(start, start + 64), mode="clip"
        )
        last_bit = (np.minimum(left_lengths - start, 64) - 1).astype(np.uint64)
        vn = np.zeros(len(left), np.uint64)
        vp = ~vn
        for word, hp_carry, hn_carry in zip(columns, hp_carries, hn_carries):
            match_masks = np.packbits(stripe == word[:, None], bitorder="little").view(
                "<u8"
            )
            x = match_masks | vn | hn_carry
            d0 = ((x & vp) + vp ^ vp) | x
            hp, hn = vn | ~(d0 | vp), vp & d0
            carry_out = hp >> last_bit & 1, hn >> last_bit & 1
            hp, hn = hp << 1 | hp_carry, hn << 1 | hn_carry
            vp, vn = hn | ~(d0 | hp), hp & d0
            hp_carry[:], hn_carry[:] = carry_out
    return left_lengths + (hp_carries - hn_carries).view(np.int64).sum(
        axis=0, where=positions < right_lengths
    )

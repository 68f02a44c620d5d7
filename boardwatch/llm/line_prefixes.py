"""Prefix filtering: any two lines with high edit similarity are guaranteed to share a bucket.

Lines are padded at both ends and split into word trigrams. An edit changes at most three n-grams,
so at 80% similarity at most 0.6 n-grams per word are missing from the other line. If all lines sort
their n-grams in the same global order, this bounds how many can precede the first n-gram that two
similar lines share. Any order finds every pair, but putting rare n-grams first keeps the buckets
small. Frequencies are counted across all lines.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boardwatch.llm.arrays import (
    from_binary_array,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
    to_binary_array,
)
from boardwatch.llm.words import Words, position_weights

_NGRAM_WORDS = 3
_SLOT_BITS = 20
_COUNTER_PARTS = 16
_TIE_BITS = 26
_WEIGHT_BITS = 10
_ORDER_BITS = 42
_TASK_WORDS = 2_000_000

# `size` is the line's word count, and `reach` is the maximum word count of a match on this n-gram.
# Both are stored as the index of the first bin bound >= the value, which preserves their order.
_ENTRY_DTYPE = np.dtype(
    [("digest", "<i8"), ("gram", "<u4"), ("size", "u1"), ("reach", "u1")]
)
_SIZE_BIN_BOUNDS = np.r_[np.arange(64), 64 * 1.03 ** np.arange(191), 2**31].astype(
    np.int64
)
_SIZE_TO_BIN = np.searchsorted(
    _SIZE_BIN_BOUNDS, np.arange(_SIZE_BIN_BOUNDS[-2] + 2)
).astype(np.uint8)

LineReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Words]]


class FrequencyCounter:
    """Per-task word and n-gram counts, indexed by hash slot."""

    def __init__(self, min_percent: int):
        self._length = _choose_ngram_length(min_percent)
        self._counts = np.zeros((2, 2**_SLOT_BITS), np.uint32)

    def add(self, words: Words) -> None:
        for counts, hashes in zip(
            self._counts, (words.hashes, _hash_ngrams(words, self._length))
        ):
            np.add.at(counts, _hashes_to_slots(hashes), np.uint32(1))

    def parts(self) -> list[dict]:
        """Return `part` and compressed `counts` rows, one per independently summed slot range."""
        parts = enumerate(self._counts.reshape(_COUNTER_PARTS, -1))
        return [
            {"part": part, "counts": zlib.compress(counts, 1)} for part, counts in parts
        ]


def merge_counts(partial_counts: DataFrame) -> np.ndarray:
    """Sum the `FrequencyCounter.parts` of all tasks into word and n-gram counts per slot."""

    def sum_counts(parts: pa.Table) -> pa.Table:
        total = np.zeros(2 * 2**_SLOT_BITS // _COUNTER_PARTS, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        return pa.table(
            {"part": parts["part"][:1], "counts": [zlib.compress(total, 1)]}
        )

    totals = np.zeros((2, 2**_SLOT_BITS), np.int64)
    summed = partial_counts.groupBy("part").applyInArrow(
        sum_counts, "part int, counts binary"
    )
    for part, counts in summed.collect():
        totals.reshape(_COUNTER_PARTS, -1)[part] = np.frombuffer(
            zlib.decompress(counts), np.int64
        )
    return totals


def compute_digests(words: Words) -> np.ndarray:
    """Return an order-sensitive hash of each line's words."""
    positional_hashes = mix64(
        words.hashes + concat_ranges(0, words.counts).view(np.uint64)
    )
    return sums(positional_hashes, words.offsets).view(np.int64)


def shared_buckets(
    texts: DataFrame, read_lines: LineReader, counts: np.ndarray, min_percent: int
) -> DataFrame:
    """Return `bucket`, `digest` and `reach` rows for buckets with multiple distinct lines.

    A bucket's id is a hash of its lines, so lines that share many n-grams repeat the same bucket.

    Args:
        read_lines: Splits batches of `texts` into the words of each line.
        counts: The output of `merge_counts` for those lines.
    """
    log_freqs = _log_frequencies(counts)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(math.ceil(counts[0].sum() / _TASK_WORDS), 4 * parallelism)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in read_lines(batches):
            ngrams, entries = _compute_prefixes(words, log_freqs, min_percent)
            task_ids = ((ngrams >> 32) % num_tasks).astype(
                np.min_scalar_type(num_tasks)
            )
            order = np.argsort(task_ids, kind="stable")
            offsets = find_run_offsets(task_ids[order])
            packed_entries = to_binary_array(entries.take(order), offsets)
            target_tasks = task_ids[order[offsets[:-1]]].astype(np.int64)
            yield pa.record_batch({"task": target_tasks, "entries": packed_entries})

    by_task = texts.mapInArrow(partition_entries, "task long, entries binary").groupBy(
        "task"
    )
    return by_task.applyInArrow(
        _build_candidate_buckets, "bucket long, digest long, reach long"
    )


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled counts, with 0 for n-gram slots that are not well above the median.

    Many rare n-grams collide in each slot, so only their word frequencies can distinguish them.
    Frequent n-grams include those from repeated passages, even if their words are rare.
    """
    word_counts, ngram_counts = np.maximum(counts, 1)
    is_frequent = ngram_counts > 2 * np.median(ngram_counts) + 4
    return np.stack(
        [4 * np.log2(word_counts), is_frequent * np.log2(ngram_counts)]
    ).astype(np.uint8)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _choose_ngram_length(min_percent: int) -> int:
    """Return the n-gram length, reduced if the allowed edits could change every n-gram."""
    return min(_NGRAM_WORDS, 99 // max(100 - min_percent, 1))


def _windows(
    values: np.ndarray, words: Words, n: int, pad_value: int
) -> list[np.ndarray]:
    """Return one array per n-gram position, holding every n-gram's word value at that position."""
    padded = np.insert(values, np.repeat(words.offsets, n - 1), pad_value)
    return [padded[position : len(padded) - n + 1 + position] for position in range(n)]


def _hash_ngrams(words: Words, n: int) -> np.ndarray:
    """Hash all n-grams. With padding, each line has `n - 1` more n-grams than words."""
    return sum(
        map(np.multiply, _windows(words.hashes, words, n, 0), position_weights(n))
    )


def _compute_prefixes(
    words: Words, log_freqs: np.ndarray, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes and `_ENTRY_DTYPE` records of each distinct line's rarest n-grams."""
    n, (word_freqs, ngram_freqs) = _choose_ngram_length(min_percent), log_freqs
    lengths = words.counts + n - 1
    max_loss_percent = n * (100 - min_percent)
    ngrams = _hash_ngrams(words, n)
    weights = word_freqs[_hashes_to_slots(words.hashes)].astype(np.int16)
    weights = sum(_windows(weights, words, n, word_freqs.max()))
    weights = (
        ngram_freqs[_hashes_to_slots(ngrams)].astype(np.int64) << _WEIGHT_BITS | weights
    )
    line_idx = np.repeat(np.arange(len(lengths)), lengths)
    keys = weights << _TIE_BITS | (ngrams >> (64 - _TIE_BITS)).view(np.int64)
    # Truncate keys to fit the line index and position. Tied n-grams share their lowest rank.
    positions = concat_ranges(0, lengths)
    position_bits = int(lengths.max(initial=0)).bit_length()
    key_bits = min(63 - position_bits - len(lengths).bit_length(), _ORDER_BITS)
    keys = np.sort(
        (line_idx << key_bits | keys >> (_ORDER_BITS - key_bits)) << position_bits
        | positions
    )
    tie_offsets = find_run_offsets(keys >> position_bits)
    ranks = np.repeat(positions[tie_offsets[:-1]], np.diff(tie_offsets))

    digests = compute_digests(words)
    max_rank = np.full(len(lengths), -1)
    lines = np.flatnonzero(words.counts)
    lines = lines[np.unique(digests[lines], return_index=True)[1]]
    max_rank[lines] = max_loss_percent * words.counts[lines] // 100
    prefix = np.flatnonzero(ranks <= max_rank[line_idx])
    ranks = ranks[prefix]
    prefix = prefix - positions[prefix] + (keys[prefix] & (2**position_bits - 1))
    run_starts = find_run_offsets(line_idx[prefix], ngrams[prefix])[:-1]
    ranks = ranks[run_starts]
    prefix = prefix[run_starts]

    sizes = words.counts[line_idx[prefix]]
    entries = np.empty(len(prefix), _ENTRY_DTYPE)
    entries["digest"], entries["gram"] = digests[line_idx[prefix]], ngrams[prefix]
    entries["size"] = _bin_sizes(words.counts)[line_idx[prefix]]
    # If this is the first shared n-gram, earlier ones are unmatched, which tightens the size bound.
    positional_bound = 100 * (sizes - ranks) // (100 - max_loss_percent)
    entries["reach"] = _bin_sizes(
        np.minimum(100 * sizes // min_percent, positional_bound)
    )
    return ngrams[prefix], entries


def _bin_sizes(sizes: np.ndarray) -> np.ndarray:
    return _SIZE_TO_BIN.take(sizes, mode="clip")


def _build_candidate_buckets(parcels: pa.Table) -> pa.Table:
    """Bucket the lines of each n-gram by merging overlapping [`size`, `reach`] intervals."""
    entries, _ = from_binary_array(parcels["entries"], _ENTRY_DTYPE)
    keys = np.sort(entries["gram"].astype(np.int64) << 32 | np.arange(len(entries)))
    ngram_counts = np.diff(find_run_offsets(keys >> 32))
    entries = entries.take(
        keys[np.repeat(ngram_counts > 1, ngram_counts)] & (2**32 - 1)
    )
    ngrams = entries["gram"].astype(np.uint64) << 32
    sizes = ngrams | entries["size"]
    max_sizes = ngrams | entries["reach"]
    order = np.argsort(sizes)
    overlaps_prev = np.zeros(len(order) + 1, bool)
    overlaps_prev[1:-1] = (
        sizes[order][1:] <= np.maximum.accumulate(max_sizes[order])[:-1]
    )
    has_overlap = overlaps_prev[:-1] | overlaps_prev[1:]
    entries = entries[order[has_overlap]]
    buckets = np.cumsum(~overlaps_prev[:-1])[has_overlap]

    entries = entries[np.lexsort((entries["reach"], entries["digest"], buckets))]
    last_idx = find_run_offsets(buckets, entries["digest"])[1:] - 1
    offsets = find_run_offsets(buckets[last_idx])
    bucket_hashes = sums(
        mix64(entries["digest"][last_idx].view(np.uint64)), offsets
    ).view(np.int64)
    bucket_idx = offsets_to_parent_indices(offsets)
    is_shared = np.diff(offsets)[bucket_idx] > 1
    entries = entries[last_idx[is_shared]]
    return pa.table(
        {
            "bucket": bucket_hashes[bucket_idx[is_shared]],
            "digest": entries["digest"].copy(),
            "reach": _SIZE_BIN_BOUNDS[entries["reach"]],
        }
    )

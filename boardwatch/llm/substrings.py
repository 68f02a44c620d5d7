"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences yield every residue. For
any two occurrences of a window, a common shift smaller than the period therefore moves both start
positions into the cover. Only the short n-grams at those positions, the anchors, are hashed across
the whole corpus. Duplicate anchors are then expanded to the windows that contain them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm import blocks
from boardwatch.llm.arrays import (
    find_sorted_indices,
    from_binary_array,
    concat_ranges,
    find_run_offsets,
    sorted_distinct,
    sums,
    to_binary_array,
)
from boardwatch.llm.blocks import MESSAGE_SCHEMA
from boardwatch.llm.tables import select_ids_and_texts
from boardwatch.llm.words import CASE_SENSITIVE_TABLE, Words, hash_ngrams

# Perfect difference covers by period: each nonzero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SCHEMA = """doc_id long, n_words long, n_removed long,
             removed array<struct<start: long, end: long>>, text binary"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int,
    keep_spacing: bool = True,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared case-sensitively. Windows are matched against
    the original input using fingerprints that scale with the corpus, for a false positive rate of
    about 1 in 10^13 windows.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `removed` (word spans from
    `start` inclusive to `end` exclusive) and the remaining `text`. The text retains its original
    whitespace if `keep_spacing` is set; otherwise its words are joined by single spaces.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching. Other columns
    are ignored, and empty input returns no rows.
    """
    by_block, num_buckets = blocks.partition_into_blocks(
        select_ids_and_texts(docs), block_bytes
    )
    search = _PassageSearch(window, num_buckets, keep_spacing)

    messages = by_block.applyInArrow(
        lambda block_key, rows: search.send_anchors(block_key, rows), MESSAGE_SCHEMA
    )
    shared_anchors = blocks.aggregate_shared_keys(messages, np.uint32)
    messages = by_block.cogroup(shared_anchors.groupBy("receiver")).applyInArrow(
        lambda block_key, rows, responses: search.send_windows(
            block_key, rows, responses
        ),
        MESSAGE_SCHEMA,
    )
    shared_windows = blocks.aggregate_shared_keys(messages, np.uint64, np.minimum)
    result = by_block.cogroup(
        shared_anchors.union(shared_windows).groupBy("receiver")
    ).applyInArrow(lambda rows, responses: search.remove(rows, responses), _SCHEMA)
    return result.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _PassageSearch:
    """The three deduplication passes over a block. Each recomputes its intermediate state from
    the texts, which is cheaper than persisting it."""

    window: int
    buckets: int
    keep_spacing: bool

    @property
    def period(self) -> int:
        """The largest period for which an anchor spans at least half a window."""
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    def send_anchors(self, block_key: tuple, rows: pa.Table) -> pa.Table:
        # Shuffling 32 bits of the hash is enough: a collision only adds window comparisons.
        _, hashes = self._anchors(rows, Words(rows["text"], CASE_SENSITIVE_TABLE))
        hashes = sorted_distinct(hashes)
        return blocks.pack_messages(
            block_key[0].as_py(), (hashes >> 32) % self.buckets, _low_32_bits(hashes)
        )

    def send_windows(
        self, block_key: tuple, rows: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        words = Words(rows["text"], CASE_SENSITIVE_TABLE)
        starts, group_offsets, keys, min_doc_ids = self._windows(
            rows, words, shared_anchors
        )
        # Bucket by a second hash, which increases the effective fingerprint width.
        bucket_hashes = hash_ngrams(
            words.hashes, starts[group_offsets[:-1]], self.window, seed=1
        )
        return blocks.pack_messages(
            block_key[0].as_py(), bucket_hashes % self.buckets, keys, min_doc_ids
        )

    def remove(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(rows["text"], CASE_SENSITIVE_TABLE)
        is_anchor = responses["values"].is_null()
        starts, group_offsets, keys, min_doc_ids = self._windows(
            rows, words, responses.filter(is_anchor)
        )
        min_doc_ids = blocks.resolve_global_values(
            responses.filter(pc.invert(is_anchor)), keys, min_doc_ids
        )
        is_duplicate = _ids(rows)[words.owners[starts]] > np.repeat(
            min_doc_ids, np.diff(group_offsets)
        )
        is_removed = _coverage_mask(
            len(words.starts), starts[is_duplicate], self.window
        )

        run_offsets = find_run_offsets(is_removed, words.owners)
        is_removed_run = is_removed[run_offsets[:-1]]
        span_starts = run_offsets[:-1][is_removed_run]
        span_ends = run_offsets[1:][is_removed_run]
        doc_starts = words.offsets[words.owners[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        remaining = (
            _remove_spans(words, span_starts, span_ends)
            if self.keep_spacing
            else words.joined(~is_removed)
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": sums(is_removed, words.offsets),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, words.offsets), spans
                ),
                "text": to_binary_array(*remaining),
            }
        )

    def _anchors(self, rows: pa.Table, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor start indices and hashes. Anchors fit inside a window at any shift."""
        length = self.window - self.period + 1
        is_eligible = (words.counts >= self.window) & np.asarray(
            rows["doc_id"].is_valid()
        )
        counts = np.where(is_eligible, words.counts - length + 1, 0)
        positions = concat_ranges(0, counts)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]
        starts = (positions + np.repeat(words.offsets[:-1], counts))[in_cover]
        return starts, hash_ngrams(words.hashes, starts, length)

    def _windows(
        self, rows: pa.Table, words: Words, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Expand anchors duplicated within or across blocks to all windows that contain them.

        Returns the window start indices sorted by hash, the offsets of each group of identical
        windows, and each group's hash and minimum `doc_id`.
        """
        anchors, hashes = self._anchors(rows, words)
        sorted_hashes = np.sort(hashes)
        local_duplicates = _low_32_bits(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        duplicates = np.concatenate(
            [local_duplicates, from_binary_array(shared_anchors["keys"], np.uint32)[0]]
        )
        anchors = anchors[
            find_sorted_indices(sorted_distinct(duplicates), _low_32_bits(hashes)) >= 0
        ]

        starts = np.flatnonzero(
            _coverage_mask(len(words.starts), anchors - self.period + 1, self.period)
        )
        text_indices = words.owners[starts]
        starts = starts[starts + self.window <= words.offsets[text_indices + 1]]
        keys = hash_ngrams(words.hashes, starts, self.window)
        order = np.argsort(keys)
        starts = starts[order]
        group_offsets = find_run_offsets(keys[order])
        min_doc_ids = np.minimum.reduceat(
            _ids(rows)[words.owners[starts]], group_offsets[:-1]
        )
        return starts, group_offsets, keys[order[group_offsets[:-1]]], min_doc_ids


def _ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(0).to_numpy()


def _low_32_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _coverage_mask(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in any `[start, start + length)`. Starts may be negative."""
    covered = np.zeros(size, bool)
    for shift in range(length):
        covered[np.maximum(starts + shift, 0)] = True
    return covered


def _remove_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text bytes and offsets with the word spans and their trailing whitespace removed."""
    text_ends = words.byte_offsets[words.owners[span_starts] + 1]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[span_ends], text_ends
    )
    removed_indices = concat_ranges(
        words.starts[span_starts], byte_ends - words.starts[span_starts]
    )
    return np.delete(words.raw, removed_indices), words.byte_offsets - np.searchsorted(
        removed_indices, words.byte_offsets
    )

"""Vectorized word splitting, word hashing and n-gram hashing."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from boardwatch.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)

SPACE = ord(" ")

# Entry n selects the first n bytes (0 to 8) of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

CASE_SENSITIVE_TABLE = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE_TABLE = build_translation_table(WHITE_SPACE, lower_case=True)
NO_PUNCTUATION_TABLE = build_translation_table(NOT_ALPHANUMERIC, lower_case=True)


class Words:
    """The words in a batch of texts, indexed consecutively. Null texts have no words.

    Attributes:
        raw: The concatenated UTF-8 bytes of the texts, delimited by `byte_offsets`.
        data: The same bytes after applying the translation table.
        starts, ends: The byte range of each word.
        offsets: The index of each text's first word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, table: bytes):
        self.raw, self.byte_offsets = from_binary_array(texts, np.uint8)
        self.data = np.frombuffer(self.raw.tobytes().translate(table), np.uint8)
        in_word = self.data != SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def joined(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join each text's selected words with single spaces and return the bytes and offsets."""
        starts = self.starts[selection]
        text_indices = self.owners[selection]
        has_next = np.diff(text_indices, append=-1) == 0
        lengths = self.ends[selection] - starts + has_next
        output_offsets = lengths_to_offsets(lengths)
        data = self.data[concat_ranges(starts, lengths)]
        return (
            data,
            output_offsets[np.searchsorted(text_indices, np.arange(len(self.offsets)))],
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_chunks(starts, lengths) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = mix64(
        hash_chunks(starts[span_indices] + offsets, lengths[span_indices] - offsets)
        + offsets.view(np.uint64)
    )
    hashes[long_spans] += sums(tail_hashes, lengths_to_offsets(tail_counts))
    return mix64(hashes)


def position_weights(length: int, seed: int = 0) -> np.ndarray:
    """Return an odd pseudorandom multiplier for each position in an n-gram."""
    return mix64(
        np.arange(length, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram of `length` words at each start index."""
    weighted_sum = np.zeros(len(starts), np.uint64)
    for position, weight in enumerate(position_weights(length, seed)):
        weighted_sum += word_hashes[position:][starts] * weight
    return mix64(weighted_sum)


def count_per_text(
    text_indices: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (text, value) pairs with counts. Values must fit in `bits` bits."""
    pairs = np.sort(text_indices << bits | values.astype(np.int64))
    offsets = find_run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs >> bits, pairs & (2**bits - 1), np.diff(offsets)

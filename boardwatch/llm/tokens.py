"""Encode texts as token ids using a `tokenizers` definition file."""

from __future__ import annotations

import re
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from boardwatch.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    release_memory,
    slice_by_budget,
)
from boardwatch.llm.words import hash_spans

# `tokenizers` needs on the order of 100x the input text size in memory.
_CALL_BYTES = 2**16

# Word splitting and cache lookups need over 10x the input text size in memory.
_SPLIT_BYTES = 2**18

# Word cache capacity: about 1.5 million words.
_MEMORY_BYTES = 42 * 2**20
_HASH_BITS = 22

_END_OF_LATIN = 0x250


class Tokenizer:
    """A tokenizer for Spark tasks. Its definition is read once on the driver and broadcast.

    Args:
        path: Path to a `tokenizers` JSON file.
        end_id: The token id to append to every text.
        by_word: Whether to encode each distinct word once and cache it, which is several times
            faster. Valid only if whitespace just separates tokens and is not encoded in the ids.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, end_id: int, by_word: bool = False
    ):
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(
            tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max(max_token_id, end_id) < 2**16 else "<u4")
        self._end_id = end_id
        self._encoder_class = _CachingWordEncoder if by_word else _TextEncoder
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end token to each text.

        Texts are not truncated, and nulls are treated as empty.
        """
        # Workers reuse broadcast values across tasks, so an encoder stored in one is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._encoder_class(
                worker_state["definition"], self.id_type
            )
            # Parsing the definition allocates several times the memory that the encoder retains.
            release_memory()
        ids, offsets = worker_state["encoder"].encode(texts.fill_null(""))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    def __init__(self, definition: str, id_type: np.dtype):
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, self._id_type)]
        lengths = []
        for batch_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy(), _CALL_BYTES
        ):
            encoded = list(
                map(self._ids_of, texts[batch_slice].to_numpy(zero_copy_only=False))
            )
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), self._id_type))
            lengths += map(len, encoded)
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)

    def _ids_of(self, text: str) -> list[int]:
        # Encode one text per call, because the batch API starts a thread per core on the machine.
        return self._library.encode(text, add_special_tokens=False).ids


class _SingleWordEncoder(_TextEncoder):
    """An encoder with a fast path for words of Latin letters and optional trailing punctuation.

    `tokenizers` spends most of its time on normalization and pre-tokenization, so the fast path
    calls the model directly. Each letter and punctuation mark is probed once up front, and only
    those handled independently of context qualify.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        super().__init__(definition, id_type)
        # Disable the model's cache: each word is encoded only once, and the cache would outlive
        # the model in the worker.
        if hasattr(self._library.model, "_resize_cache"):
            self._library.model._resize_cache(0)
        self._tokenize = self._library.model.tokenize
        self._endings = {}
        self._forms = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"a{letter}{letter}a") == [f"a{normalized}{normalized}a"]:
                self._forms[ord(letter)] = normalized
        letters = "".join(map(chr, self._forms))
        punct_chars = "".join(
            char for char in punctuation if self._pieces(f"a{char}") == ["a", char]
        )
        fast_path_pattern = (
            f"([{letters}]*)([{re.escape(punct_chars)}]{{0,3}})"
            if letters and punct_chars
            else "()()"
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        is_safe = not any(
            re.fullmatch(fast_path_pattern, token.content) for token in added_tokens
        )
        self._plain = re.compile(fast_path_pattern if is_safe else "()()")

    def _ids_of(self, word: str) -> list[int]:
        if not (match := self._plain.fullmatch(word)):
            return super()._ids_of(word)
        stem, suffix = match.groups()
        if suffix not in self._endings:
            self._endings[suffix] = super()._ids_of(suffix)
        tokens = self._tokenize(stem.translate(self._forms)) if stem else []
        return [token.id for token in tokens] + self._endings[suffix]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            []
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _BinaryArrayBuilder:
    """A binary array that grows in place, avoiding a full copy on every append."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(4)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        ends = len(self._data) + offsets[1:] * values.itemsize
        self._offsets += ends.astype(np.int32).data
        self._data += values.data

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(rows)


class _CachingWordEncoder:
    """A word-by-word encoder with a bounded cache that is cleared when full."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._single = _SingleWordEncoder(definition, id_type)
        self._id_type = id_type
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, self._id_type)]
        lengths = [np.empty(0, np.int64)]
        for batch_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy(), _SPLIT_BYTES
        ):
            word_lists = pc.ascii_split_whitespace(texts[batch_slice].cast(pa.string()))
            dict_encoded = word_lists.flatten().dictionary_encode()
            slots = self._slots_of(dict_encoded.dictionary)
            ids, offsets = from_binary_array(
                self._ids.take(slots).take(dict_encoded.indices), self._id_type
            )
            id_chunks.append(ids)
            lengths.append(np.diff(offsets[word_lists.offsets.to_numpy()]))
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(lengths))

    def _forget(self) -> None:
        self._words, self._ids = _BinaryArrayBuilder(), _BinaryArrayBuilder()
        self._remember(pa.array([""]))
        # Maps each hash to the slot of the most recently cached word with that hash.
        self._guesses = np.zeros(2**_HASH_BITS, np.int32)
        release_memory()

    def _remember(self, words: pa.Array) -> None:
        self._ids.extend(*self._single.encode(words))
        self._words.extend(*from_binary_array(words, np.uint8))

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slots of distinct `words`, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        data, offsets = from_binary_array(words, np.uint8)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets)) >> (64 - _HASH_BITS)
        slots = self._guesses[hashes]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(slots), words.cast(pa.binary()))
        )
        slots[misses] = self._guesses[hashes[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._remember(words.take(misses))
        return slots

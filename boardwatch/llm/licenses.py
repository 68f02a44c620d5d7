"""Detect license notices using templates compiled into word-level automata."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boardwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sorted_distinct,
    split_text_batches,
)
from boardwatch.llm.tables import select_ids_and_texts
from boardwatch.llm.words import NO_PUNCTUATION_TABLE, Words

_MARKUP_PATTERN = re.compile(r"(\[|\]|\{[^{}]*\})")
_PLACEHOLDER_PATTERN = re.compile(r"\{\w+:(\d+)-(\d+)\}")

_SCHEMA = """doc_id long, n_words long, n_matched long,
             matches array<struct<label: string, start: long, end: long>>"""


@dataclass(frozen=True)
class Template:
    """A license notice template. Words must match exactly, ignoring ASCII case and punctuation.

    In `markup`, `[...]` marks an optional region, which may contain nested regions. `{name:1-12}`
    is a placeholder that matches any 1 to 12 words.
    """

    label: str
    markup: str


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Match every template at every position in each document's full text, without a shuffle.

    Returns one row per input row with `doc_id`, `n_words`, `n_matched` (words covered by any match)
    and `matches`. Each match has a `label` and a half-open word range [`start`, `end`). Matches are
    sorted by start, then by template order. When matches of the same template share a start or an
    end, the longest is kept.

    Null or empty text has no words and no matches. Null and duplicate ids are passed through,
    other columns are ignored, and empty input returns no rows.
    """
    automata = [TemplateAutomaton(template.markup) for template in templates]
    labels = [template.label for template in templates]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"], NO_PUNCTUATION_TABLE)
            template_spans = [automaton.spans(words) for automaton in automata]
            template_ids = np.repeat(
                np.arange(len(template_spans)),
                [spans.shape[1] for spans in template_spans],
            )
            starts, ends = np.hstack([np.empty((2, 0), np.int64), *template_spans])
            order = np.argsort(starts, kind="stable")
            doc_starts = words.offsets[words.owners[starts]]
            relative_bounds = [(bound - doc_starts)[order] for bound in (starts, ends)]
            fields = [
                pa.array(labels, pa.string()).take(template_ids[order]),
                *relative_bounds,
            ]
            matches = pa.StructArray.from_arrays(fields, ["label", "start", "end"])
            matches_per_doc = np.bincount(words.owners[starts], minlength=len(batch))
            matched_positions = sorted_distinct(concat_ranges(starts, ends - starts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_matched": np.diff(
                        np.searchsorted(matched_positions, words.offsets)
                    ),
                    "matches": pa.ListArray.from_arrays(
                        lengths_to_offsets(matches_per_doc), matches
                    ),
                }
            )

    return select_ids_and_texts(docs).mapInArrow(scan_batches, _SCHEMA)


class TemplateAutomaton:
    """A template compiled to an NFA. Each state consumes one word and may have epsilon transitions.

    Epsilon transitions only go forwards, so one pass over the states advances all partial matches.

    Raises:
        ValueError: If the markup is malformed, or a match could be empty or start with a wildcard.
    """

    def __init__(self, markup: str):
        # Hash of the word each state consumes; None is a wildcard.
        self._reads: list[int | None] = []
        self._skips: dict[int, list[int]] = defaultdict(list)
        open_regions = []
        for token in _MARKUP_PATTERN.split(markup):
            current_state = len(self._reads)
            if token == "[":
                open_regions.append(current_state)
            elif token == "]" and open_regions:
                if (start := open_regions.pop()) < current_state:
                    self._skips[start].append(current_state)
            elif (placeholder := _PLACEHOLDER_PATTERN.fullmatch(token)) and int(
                placeholder[1]
            ) <= int(placeholder[2]):
                self._reads += [None] * int(placeholder[2])
                for state in range(
                    current_state + int(placeholder[1]), len(self._reads)
                ):
                    self._skips[state].append(len(self._reads))
            elif set(token) & set("]{}"):
                raise ValueError(f"Malformed region {token!r} in template {markup!r}.")
            else:
                self._reads += Words(
                    pa.array([token]), NO_PUNCTUATION_TABLE
                ).hashes.tolist()
        if open_regions:
            raise ValueError(
                f"An optional region is not closed in template {markup!r}."
            )
        self._first_words = {
            [*self._reads, None][state] for state in self._entry_states()
        }
        if None in self._first_words:
            raise ValueError(
                f"Template {markup!r} needs mandatory wording before any replacement."
            )

    def spans(self, words: Words) -> np.ndarray:
        """Return a 2 x N array of each match's start (inclusive) and end (exclusive) word index."""
        is_candidate_start = np.any(
            [words.hashes == word_hash for word_hash in self._first_words], axis=0
        )
        starts = np.flatnonzero(is_candidate_start)
        matches_by_state = defaultdict(list, {0: [np.stack([starts, starts])]})
        for state, expected_hash in enumerate(self._reads):
            if state not in matches_by_state:
                continue
            partial_matches = _merge_partial_matches(matches_by_state.pop(state))
            if not partial_matches.size:
                continue
            for target in self._skips.get(state, ()):
                matches_by_state[target].append(partial_matches)
            partial_matches = partial_matches[
                :,
                partial_matches[1]
                < words.offsets[words.owners[partial_matches[0]] + 1],
            ]
            if expected_hash is not None:
                partial_matches = partial_matches[
                    :, words.hashes[partial_matches[1]] == expected_hash
                ]
            matches_by_state[state + 1].append(partial_matches + [[0], [1]])
        if len(self._reads) not in matches_by_state:
            return np.empty((2, 0), np.int64)
        accepted = _merge_partial_matches(matches_by_state[len(self._reads)])
        longest = accepted[:, find_run_offsets(accepted[0])[1:] - 1]
        return longest[:, np.unique(longest[1], return_index=True)[1]]

    def _entry_states(self) -> set[int]:
        states = {0}
        for state in sorted(self._skips):
            if state in states:
                states.update(self._skips[state])
        return states


def _merge_partial_matches(match_arrays: list[np.ndarray]) -> np.ndarray:
    """Merge partial matches into sorted, deduplicated (start, position) columns."""
    if len(match_arrays) == 1:
        return match_arrays[0]
    merged = np.hstack(match_arrays)
    merged = merged[:, np.lexsort(merged[::-1])]
    return merged[:, find_run_offsets(*merged)[:-1]]

"""Packed sequences contain every piece exactly once, with no gaps or overflow and little padding."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from boardwatch.llm.packing_plan import best_fit_decreasing, plan_sequences
from boardwatch.llm.tokens import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_token_ids,
    tokenizer_path,
)


def expand_patterns(patterns, counts, capacity):
    sequences = [
        list(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]
    assert Counter(length for lengths in sequences for length in lengths) == counts
    assert all(0 < sum(lengths) <= capacity for lengths in sequences)
    return sorted(map(sorted, sequences))


def reference_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(capacity - gap for gap in gaps)


def test_plan_fills_gaps_with_available_singles_pairs_and_triples():
    counts = Counter([90, 10, 71, 15, 14, 61, 13, 13, 13, 56, 22])
    expected = [[10, 90], [13, 13, 13, 61], [14, 15, 71], [22, 56]]
    assert expand_patterns(plan_sequences(counts, 100), counts, 100) == expected


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    assert len(expand_patterns(plan_sequences(counts, 100), counts, 100)) == 9
    assert len(expand_patterns(best_fit_decreasing(counts, 100), counts, 100)) == 11


def test_plans_are_valid_for_random_lengths():
    rng = random.Random(10)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        candidate_lengths = rng.choices(range(1, capacity + 1), k=8)
        lengths = rng.choices(candidate_lengths, k=rng.randrange(60))
        counts = Counter(lengths)
        expand_patterns(plan_sequences(counts, capacity), counts, capacity)
        sequences = expand_patterns(
            best_fit_decreasing(counts, capacity), counts, capacity
        )
        assert sorted(map(sum, sequences)) == reference_best_fit(lengths, capacity)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {length: int(1e8 * math.exp(-length / 700)) for length in range(1, 2049)}
    patterns = plan_sequences(counts, 2048)
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert (
        len(patterns) < 3 * 2048
        and sum(repeats for _, repeats in patterns) < 1.0001 * lower_bound
    )


def test_packing_round_trips_every_document(spark):
    generator, capacity = TextGenerator(10), 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generator.text(5_000),
        *["same length"] * 200,
    ]
    rows = generator.numbered(
        texts + [generator.text(count % 40) for count in range(200)]
    )
    rows += [(None, "no id"), (1, "twice"), (1, "twice")]
    tokenizer = Tokenizer(spark, tokenizer_path(), 0, by_word=True)
    pieces_df = split_into_pieces(documents(spark, rows), tokenizer, capacity)
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumns({"rank": F.lit(0), "offset": F.lit(0)}), capacity
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    actual = []
    for piece in assigned_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.piece, piece.start, ids.tolist()))
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows(actual, expected)
    assert max(len(row.ids) // 4 for row in sequences.values()) == capacity
    assert len(sequences) <= len(
        reference_best_fit([len(piece[-1]) for piece in expected], capacity)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), Tokenizer(spark, tokenizer_path(), 0), 8
    )
    assert assemble_sequences(assign_pieces_to_sequences(pieces_df, 8)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(spark.range(10).toDF("length"), 8)

"""Test the vectorised helpers against reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from boardwatch.llm.arrays import slice_by_budget, to_binary_array
from boardwatch.llm.components import Forest
from boardwatch.llm.words import CASE_SENSITIVE_TABLE, Words
from tests.llm.corpora import reference_connected_components, reference_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aaaaaaabé\0 \n\v", max_size=40), max_size=6))
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(["left out", *texts], pa.string())[1:], CASE_SENSITIVE_TABLE)
    expected = [reference_words(text) for text in texts]
    assert to_binary_array(*words.joined()).to_pylist() == [
        " ".join(doc_words).encode() for doc_words in expected
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    word_hash_pairs = set(zip(all_words, words.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(set(all_words)) == len(set(words.hashes.tolist()))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_within_budget(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_budget(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_forest_keeps_only_spanning_edges(edges):
    forest = Forest(20)
    components = reference_connected_components(range(20), edges)
    spanning_indices = forest.link(*np.array(edges, int).reshape(-1, 2).T)
    assert forest.roots.tolist() == [min(components[node]) for node in range(20)]
    assert (
        reference_connected_components(range(20), [edges[i] for i in spanning_indices])
        == components
    )
    assert len(spanning_indices) == 20 - len(set(forest.roots))

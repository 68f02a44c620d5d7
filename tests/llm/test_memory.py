"""Test that peak worker memory stays low relative to input batch size. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from boardwatch.llm import mixing
from boardwatch.llm.tokens import Tokenizer
from tests.llm.corpora import TextGenerator, reference_token_ids, tokenizer_path

COPIES = 40


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(14)
    return [generator.text(300) for _ in range(30)]


def run_with_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_peak_memory_is_under_3x_batch_size(spark, texts):
    tokenizer = Tokenizer(spark, tokenizer_path(), 0, by_word=True)
    batch = pa.array(texts * COPIES)
    tokenizer.encode(pa.array(texts))
    (ids, offsets), peak_bytes = run_with_peak_memory(lambda: tokenizer.encode(batch))
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [reference_token_ids(text, 0) for text in texts] * COPIES
    assert peak_bytes < 3 * batch.nbytes


def test_topic_assignment_peak_memory_is_under_2x_batch_size(texts):
    batch = pa.array(texts * COPIES)
    topics, peak_bytes = run_with_peak_memory(lambda: mixing._assign_topics(batch, 8))
    assert (
        topics.to_pylist()
        == mixing._assign_topics(pa.array(texts), 8).to_pylist() * COPIES
    )
    assert peak_bytes < 2 * batch.nbytes

"""Token files contain exactly the token IDs produced by encoding each full text."""

import random
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm import tokens
from boardwatch.llm.token_files import read_token_files, write_token_files
from boardwatch.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_token_ids,
    tokenizer_path,
)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word", "id_type"),
    [("word_bpe_49k.json", 1, True, "<u2"), ("byte_bpe_50k.json", 2**31, False, "<u4")],
)
def test_token_files_round_trip(spark, tmp_path, name, end_id, by_word, id_type):
    generator = TextGenerator(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(50_000),
        *(generator.text(count) for count in range(80)),
    ]
    rows = [
        (None, "no id"),
        *sorted([*generator.numbered(texts), (7, "twice"), (7, "twice")]),
    ]
    session = spark.newSession()
    output_dir = tmp_path / "with space"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    tokenizer = Tokenizer(session, tokenizer_path(name), end_id, by_word)
    shards = write_token_files(
        documents(session, rows[::-1]), str(output_dir), tokenizer
    ).collect()

    expected = [reference_token_ids(text, end_id, name) for _, text in rows]
    shard_tokens = [
        np.memmap(output_dir / f"{shard.name}.ids", id_type, "r") for shard in shards
    ]
    assert len(shards) == 4 and np.concatenate(shard_tokens).tolist() == sum(
        expected, []
    )

    # Partial output from a failed task must be ignored.
    (output_dir / "shard-000000-lost.ids").write_bytes(b"half")
    actual = read_token_files(session, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Tokenizer(spark, tokenizer_path(), 1)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_word_cache_handles_overflow_and_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    monkeypatch.setattr(tokens, "_HASH_BITS", 6)
    generator = TextGenerator(6)
    tokenizer = Tokenizer(spark, tokenizer_path(), 0, by_word=True)
    for texts in ([generator.text(150), None, generator.text(9)] for _ in range(12)):
        ids, offsets = tokenizer.encode(pa.array(texts))
        encoded = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert encoded == [reference_token_ids(text, 0) for text in texts]


def test_per_word_encoding_matches_reference_on_random_characters(spark):
    rng = random.Random(7)
    tokenizer = Tokenizer(spark, tokenizer_path(), 0, by_word=True)
    fragments = [
        *map(chr, range(0x400)),
        *ascii_letters * 20,
        *punctuation * 8,
        *" " * 600,
    ]
    fragments += ["'s", "'LL", "<|endoftext|>", "\u2003", "한", "ᄒ", "ᅡ"] * 9
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(1_500)]
    ids, _ = tokenizer.encode(pa.array(texts))
    assert ids.tolist() == [
        token_id for text in texts for token_id in reference_token_ids(text, 0)
    ]

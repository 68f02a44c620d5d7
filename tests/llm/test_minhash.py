"""Test MinHash deduplication against exact pairwise Jaccard similarity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm.minhash import MinHash, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_connected_components,
    reference_words,
)


def reference_shingles(text):
    words = reference_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_dedup(rows):
    shingles = [reference_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j])
    ]
    for index, cluster in reference_connected_components(
        range(len(rows)), edges
    ).items():
        min_doc_id = min({rows[member][0] for member in cluster} - {None}, default=None)
        yield rows[index][0], len(shingles[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def make_edge_case_rows():
    generator = TextGenerator(8)
    original, prefix, long_text, chain_words = *map(
        generator.text, (90, 50, 20_000)
    ), generator.words(400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "été",
        "ÉTÉ",
        long_text,
        generator.varied(long_text, 200),
    ]
    texts += [generator.text(40)] * 60
    texts += [generator.varied(original, i % 5) for i in range(90)]
    texts += [f"{prefix} {generator.text(length)}" for length in range(5, 65)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Sharing 30 of 40 shingles exactly meets the threshold; 29 of 40 falls just below it.
    for words, prefix_length in ((generator.words(44), 34), (generator.words(44), 33)):
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    id_edge_cases = [
        (None, original),
        (None, "alone"),
        (1, "same"),
        (1, "same"),
        (1, "one"),
    ]
    return generator.numbered(texts) + id_edge_cases


@pytest.mark.parametrize(
    "case", ["ordinary", "distributed", "crowded buckets", "empty"]
)
def test_clusters_match_brute_force(spark, strained, concurrently, case):
    def check(case):
        rows = [] if case == "empty" else make_edge_case_rows()
        minhash = MinHash(bands=12, rows=1) if case == "crowded buckets" else MinHash()
        docs_df = documents(strained if case == "distributed" else spark, rows)
        clusters_df = find_near_duplicates(docs_df, minhash).drop(
            "known_id", "text_hash"
        )
        assert_same_rows(clusters_df, brute_force_dedup(rows))

    concurrently(check)


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    generator, minhash = TextGenerator(1), MinHash()
    pairs = [
        (words, words[:154]) for words in (generator.words(204) for _ in range(400))
    ]
    shingles, offsets = minhash.shingles(
        pa.array([" ".join(doc) for pair in pairs for doc in pair])
    )
    signatures = minhash.signatures(shingles, offsets[:-1])
    matches = signatures[:, 0::2] == signatures[:, 1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.mean(axis=0).std() < 1.1 * np.sqrt(0.75 * 0.25 / len(matches))
    band_matches = matches.reshape(minhash.bands, minhash.rows, -1).all(axis=1)
    assert band_matches.mean() == pytest.approx(0.75**minhash.rows, abs=0.015)

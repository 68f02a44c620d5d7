"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import math
import random
import re
import time
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm import fuzzy_lines, hamming
from boardwatch.llm.arrays import lengths_to_offsets
from boardwatch.llm.components import components
from boardwatch.llm.edit_distance import are_similar, edit_distance, is_similar
from boardwatch.llm.fuzzy_lines import (
    normalize_words,
    remove_repeated_lines,
    compute_simhashes,
)
from boardwatch.llm.line_prefixes import shared_buckets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_connected_components,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def normalize_line(line):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", line.lower())
    return re.sub("[0-9]", "0", " ".join(words))


def compute_fingerprints(lines):
    return (
        compute_simhashes(normalize_words(pa.array(lines, pa.string())))
        .view(np.uint64)
        .tolist()
    )


def brute_force_dedup(rows, min_percent):
    rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    doc_lines = {row: [] if row[1] is None else row[1].split("\n") for row in rows}
    normalized = sorted(
        {normalize_line(line) for lines in doc_lines.values() for line in lines} - {""}
    )
    edges = [
        (left, right)
        for left, right in combinations(normalized, 2)
        if is_similar(left.split(" "), right.split(" "), min_percent)
    ]
    clusters = reference_connected_components(normalized, edges)
    seen = set()
    results = {}
    for (doc_id, text), lines in doc_lines.items():
        retained = []
        for line in lines:
            if normalize_line(line) not in seen:
                retained.append(line)
            seen |= clusters.get(normalize_line(line), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
    return [results[row] for row in rows]


def awkward_rows():
    generator = TextGenerator(1)
    banner = generator.text(120)
    long_line = generator.text(3_000)
    lines = [generator.varied(banner, i % 4) for i in range(120)]
    lines += [f"Page {i % 10} of 7 -- Accept COOKIES!" for i in range(150)]
    lines += [generator.text(8) for _ in range(150)] + ["", "---", "\r"] * 9
    # Permutations of the same words share a SimHash but are not similar by edit distance.
    for words in (generator.words(30) for _ in range(3)):
        for permuted in (generator.sample(words, len(words)) for _ in range(4)):
            lines += [
                " ".join(permuted[shift:] + permuted[:shift]) for shift in range(3)
            ]
    generator.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_line,
        generator.varied(long_line, 2),
        "again\n" * 5_000,
    ]
    return [
        *generator.numbered(texts),
        (None, f"{banner}\nunnamed"),
        *[(1, "twice\ntwice")] * 2,
    ]


def rows_around_the_threshold():
    """Build lines at or one edit past the threshold, plus lines from a three-word vocabulary."""
    generator, lines = TextGenerator(5), []
    for size in [*range(1, 42), 99, 100, 400]:
        for edit in ([], ["{new}"], ["{old}", "{new}"]):
            for extra_edits in (0, 1):
                words = generator.words(size)
                lines.append(" ".join(words))
                max_edits = size // (4 if len(edit) == 2 else 5)
                for i in reversed(range(size % 2, size, 3)[: max_edits + extra_edits]):
                    substitutions = {"old": words[i], "new": generator.text(1)}
                    words[i : i + 1] = [
                        template.format(**substitutions) for template in edit
                    ]
                lines.append(" ".join(words))
    lines += [
        " ".join(generator.choices("abc", k=generator.randint(3, 12)))
        for _ in range(200)
    ]
    return generator.numbered(lines)


@pytest.mark.parametrize(
    "case", ["ordinary", "distributed", "wide", "threshold", "empty"]
)
def test_keeps_one_line_per_cluster(spark, strained, concurrently, case):
    def check(case):
        rows = {"empty": list, "threshold": rows_around_the_threshold}.get(
            case, awkward_rows
        )()
        percent = 50 if case == "wide" else 80
        docs_df = documents(strained if case == "distributed" else spark, rows)
        deduped_df = remove_repeated_lines(docs_df, min_percent=percent)
        expected = [(*row, "mine") for row in brute_force_dedup(rows, percent)]
        assert_same_rows(
            deduped_df.select("doc_id", "text", "n_lines", "n_removed", "lines"),
            expected,
        )

    concurrently(check)


def make_near_duplicate_rows(count):
    """Build variants of one line, each similar to only some of the others."""
    generator = TextGenerator(6)
    line = generator.text(40)
    return generator.numbered([generator.varied(line, 4 + i % 6) for i in range(count)])


def assert_matches_brute_force(spark, rows):
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_dedup(rows, 80),
    )


@pytest.fixture
def link_counts(monkeypatch):
    """Record the number of edges passed to each `components` call."""
    counts = []

    def components_spy(edges_df):
        counts.append(edges_df.count())
        return components(edges_df)

    monkeypatch.setattr(fuzzy_lines, "components", components_spy)
    return counts


def test_near_duplicates_are_connected_by_fewer_edges_than_lines(spark, link_counts):
    assert_matches_brute_force(spark, make_near_duplicate_rows(400))
    assert 0 < link_counts[-1] < 400


def test_prunes_dissimilar_repetitive_lines_without_comparing_text(spark, link_counts):
    words = sorted(set(TextGenerator(9).words(200)))
    rows = [(n, " ".join(["again"] * 20 + words[n:40:10] * 20)) for n in range(10)]
    assert_matches_brute_force(spark, rows)
    assert link_counts == [0, 0]


def test_splitting_candidate_group_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_BLOCK_WORDS", 1_000)
    assert_matches_brute_force(spark, make_near_duplicate_rows(200))


def test_ngram_ordering_uses_global_word_counts(spark, monkeypatch):
    generator, captured_counts = TextGenerator(8), []

    def shared_buckets_spy(texts, read, counts, min_percent):
        captured_counts.append(counts)
        return shared_buckets(texts, read, counts, min_percent)

    monkeypatch.setattr(fuzzy_lines, "shared_buckets", shared_buckets_spy)
    monkeypatch.setattr("boardwatch.llm.line_prefixes._TASK_WORDS", 100)
    assert_matches_brute_force(
        spark, [(n, f"always {generator.text(9)}") for n in range(100)]
    )
    [(word_counts, ngram_counts)] = captured_counts
    assert (word_counts.sum(), word_counts.max(), ngram_counts.sum()) == (
        1_000,
        100,
        1_200,
    )


def test_ngram_shuffle_files_are_deleted_before_line_comparison(spark, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    original_families = fuzzy_lines._families
    leftover_files = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def families_spy(*args):
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leftover_files.append(list_shuffle_files() - initial_files)
        return original_families(*args)

    initial_files = list_shuffle_files()
    monkeypatch.setattr(fuzzy_lines, "_families", families_spy)
    assert_matches_brute_force(spark, make_near_duplicate_rows(50))
    assert leftover_files == [set()]


@pytest.mark.parametrize("percent", [70, 80])
def test_vectorized_similarity_matches_scalar(percent):
    rng, lines = random.Random(7), []
    for size in [*range(1, 200), *[64, 128] * 20, 900] * 2:
        original = rng.choices(range(5), k=size)
        edits = [[[word]] * 8 + [[], [5], [word, 0]] for word in original]
        lines += [
            original,
            [word for edit in edits for word in rng.choice(edit)] or [5],
        ]
    words = np.concatenate(lines)
    offsets = lengths_to_offsets([len(line) for line in lines])
    left = np.arange(0, len(lines), 2)
    expected = [is_similar(lines[i], lines[i + 1], percent) for i in left]
    assert are_similar(words, offsets, left, left + 1, percent).tolist() == expected
    assert set(expected) == {False, True}


def test_simhash_is_bitwise_majority_of_distinct_word_hashes():
    words = sorted(set(TextGenerator(2).words(1_500)))
    votes = [
        sum(bits >> bit & 1 for bits in compute_fingerprints(words))
        for bit in range(64)
    ]
    expected = sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(words))
    assert compute_fingerprints([", ".join(words + words[:9]).upper()]) == [expected]


@pytest.mark.parametrize("stripe", [1, 7, 2_048])
def test_edit_distance_and_similarity(monkeypatch, stripe):
    monkeypatch.setattr("boardwatch.llm.edit_distance._STRIPE", stripe)
    monkeypatch.setattr("boardwatch.llm.edit_distance._NARROW_BAND", 1)
    rng = random.Random(3)
    for _ in range(150):
        left = "".join(rng.choices("abé🙂", k=rng.randrange(130)))
        edits = [[char] * 9 + ["", "x", char + "a"] for char in left]
        right = "".join(map(rng.choice, edits))
        distance = reference_edit_distance(left, right)
        assert (
            edit_distance(left, right, distance)
            == distance
            <= edit_distance(left, right, 0)
        )
        assert is_similar(left, right, 80) == (
            5 * distance <= max(len(left), len(right))
        )


@pytest.mark.parametrize("bucket_rows", [400, hamming.BUCKET_ROWS])
def test_dense_fingerprint_cluster_is_connected_by_few_pairs(
    spark, concurrently, bucket_rows
):
    def check(bucket_rows):
        rng = random.Random(4)
        bit_flips = (rng.sample(range(64), rng.randrange(1, 8)) for _ in range(4_000))
        cluster = {sum(1 << bit for bit in bits) for bits in bit_flips}
        hashes = np.array(
            [*cluster, *(rng.getrandbits(64) for _ in range(500))], np.uint64
        )
        table = pa.table(
            {"node": np.arange(len(hashes)), "simhash": hashes.view(np.int64)}
        )
        pairs = hamming.find_spanning_pairs(
            spark.createDataFrame(table), 3, bucket_rows
        ).collect()
        adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= 3
        nodes = range(len(hashes))
        assert all(adjacency[pair] for pair in map(tuple, pairs)) and len(
            pairs
        ) < 5 * len(hashes)
        assert reference_connected_components(
            nodes, pairs
        ) == reference_connected_components(nodes, np.argwhere(adjacency).tolist())

    concurrently(check)

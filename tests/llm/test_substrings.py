"""Test substring deduplication against a brute-force index of all word windows."""

import pytest

from boardwatch.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, reference_words


def brute_force_dedup(rows, window):
    def extract_ngrams(text):
        words = reference_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in extract_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else enumerate(extract_ngrams(text))
        removed = {
            start + i
            for start, ngram in ngrams
            if first_doc_ids[ngram] < doc_id
            for i in range(window)
        }
        words = reference_words(text)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_removes_duplicate_passages_at_every_alignment(spark, concurrently, window):
    def check(window):
        generator = TextGenerator(window)
        shared_text = generator.text(60)
        long_text = generator.text(30_000)
        texts = [
            *EDGE_CASE_TEXTS * 2,
            long_text,
            generator.varied(long_text, 300),
            "la " * 200,
            "la " * 70,
        ]
        texts += [
            f"{generator.text(n % 9)} {shared_text}\n{generator.text(n % 4)}"
            for n in range(150)
        ]
        for alignment in range(21 * 21):
            passage = generator.text(window - (alignment % 5 == 0))
            texts += [
                f"{generator.text(prefix_len)} {passage}"
                for prefix_len in divmod(alignment, 21)
            ]
        rows = [
            *generator.numbered(texts),
            (None, shared_text),
            (1, "twice " * 60),
            (1, "twice " * 60),
        ]
        deduped_df = remove_repeated_passages(
            documents(spark, rows), window, keep_spacing=False
        )
        assert_same_rows(deduped_df.drop("removed"), brute_force_dedup(rows, window))

    concurrently(check)


def test_reports_removed_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ta b\nc  y\n\nz a b c "), (3, "A b c")]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == ["a b c", " x\ty\n\nz ", "A b c"]
    assert [list(map(tuple, row.removed)) for row in actual] == [
        [],
        [(1, 4), (6, 9)],
        [],
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, []), 13).collect() == []

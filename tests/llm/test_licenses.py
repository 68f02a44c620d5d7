"""Test license template matching on synthetic notices and copyright holders."""

import random
import re

import pyarrow as pa
import pytest

from boardwatch.llm.license_templates import NOTICES, PHRASES
from boardwatch.llm.licenses import TemplateAutomaton, scan_licenses
from boardwatch.llm.words import NO_PUNCTUATION_TABLE, Words
from tests.compare import assert_same_rows
from tests.llm.corpora import documents


def test_automaton_matches_equivalent_regex():
    automaton = TemplateAutomaton("[a] b [c [a]] {any:1-3} c [b b]")
    pattern = re.compile("a?b(ca?)?.{1,3}c(bb)?")
    rng = random.Random(6)
    for _ in range(200):
        texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(3)]
        expected, offset = {}, 0
        for text in texts:
            for start in range(len(text)):
                ends = [
                    end
                    for end in range(len(text) + 1)
                    if pattern.fullmatch(text, start, end)
                ]
                if ends:
                    expected.setdefault(offset + max(ends), offset + start)
            offset += len(text)
        spans = automaton.spans(
            Words(pa.array([*map(" ".join, texts)]), NO_PUNCTUATION_TABLE)
        )
        assert sorted(zip(*spans[::-1].tolist())) == sorted(expected.items())


@pytest.mark.parametrize(
    "markup", ["", "[a]", "[a] {x:1-2} b", "a [b", "a]", "a {x}", "a {x:2-1}"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_finds_notices_in_edge_case_rows(spark):
    notice = "Copyright (c) 2031 Nobody. All Rights Reserved."
    cases = [
        (1, None, 0, 0, []),
        (1, "", 0, 0, []),
        (None, "all rights", 2, 0, []),
        (2, "reserved. ACC by, cc byé; Apache License, Version 3.0", 10, 0, []),
        (3, "CC_BY\ncc-by", 4, 4, [("cc-by", 0, 2), ("cc-by", 2, 4)]),
        (
            4,
            "Licensed under CC BY-NC 4.0.",
            7,
            7,
            [("cc-by-nc-4.0", 0, 7), ("cc-by", 2, 4)],
        ),
        (5, "See Apache License 2.0", 5, 4, [("apache-2.0", 1, 5)]),
        (6, notice, 7, 7, [("copyright", 0, 7), ("reserved", 4, 7)]),
        (
            7,
            "word " * 300_000 + "under the MIT license",
            300_004,
            4,
            [("mit", 300_000, 300_004)],
        ),
    ]
    result_df = scan_licenses(
        documents(spark, [case[:2] for case in cases * 2]), PHRASES + NOTICES
    )
    rows = [(*row[:3], list(map(tuple, row.matches))) for row in result_df.collect()]
    assert_same_rows(rows, [(case[0], *case[2:]) for case in cases * 2])


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, []), PHRASES).collect() == []
    assert_same_rows(
        scan_licenses(documents(spark, [(1, "cc by")]), []), [(1, 2, 0, [])]
    )

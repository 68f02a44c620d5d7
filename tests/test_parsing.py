"""Test lenient and strict JSON parsing, and CSV parsing. All malformed inputs are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from boardwatch.functions.csv_text import split_csv_fields, split_csv_lines, csv_value
from boardwatch.operators.literals import literal_table
from boardwatch.operators.parsing import parse_leniently, parse_strictly
from boardwatch.schemas import BOOLEAN, INT, STRING, make_schema

SCHEMA = make_schema(id=STRING, rating=INT, rated=BOOLEAN)
NULL_ROW = (None, None, None)

LENIENT_CASES = {
    '{"id": "a", "rating": 1500, "rated": true, "more": {"id": "b"}}': (
        "a",
        1500,
        True,
    ),
    '\n {\n  "id": "",\n  "rating": -0\n}': ("", 0, None),
    '{"id": "a"}{"id": "b"}': ("a", None, None),
    '{"id": "a"} and then anything': ("a", None, None),
    '{"id": "a", "rating": "1500", "rated": "true"}': ("a", None, None),
    '{"rating": 1500.0, "id": "a", "rated": 1}': ("a", None, None),
    '{"rating": 2147483648, "id": "a"}': ("a", None, None),
    '{"rating": -2147483648}': (None, -(2**31), None),
    '{"rating": 1' + "0" * 50 + ', "id": "a"}': ("a", None, None),
    '{"rating": "", "id": "a"}': ("a", None, None),
    '{"rating": {"rating": 7, "id": "b"}, "id": "a"}': ("a", None, None),
    '{"id": "a", "rating": {"k": 1, "k": 2}, "rated": true}': ("a", None, True),
    '{"rated": [{"k": 1, "k": 2}], "rating": 5, "id": "a"}': ("a", 5, None),
    '{"rating": [7], "rated": false}': (None, None, False),
    '{"id": "a", "id": "b", "rating": 1, "rating": "x"}': ("b", None, None),
    '{"rating": "x", "rating": 1}': (None, 1, None),
    '{"id": 12, "ID": "a"}': ("12", None, None),
    '{"id": {"a":[1,true]}}': ('{"a":[1,true]}', None, None),
    '{"\\u0069d": "\\u00e9\\n"}': ("é\n", None, None),
    '{"id": "a", "_flaw": "a field like any other"}': ("a", None, None),
    '{"id": "a", "rating": 15': NULL_ROW,
    '{"id": "a", "rating": 15x, "rated": true}': NULL_ROW,
    '{"id": "a",}': NULL_ROW,
    "{'id': 'a'}": NULL_ROW,
    '[{"id": "a"}]': NULL_ROW,
    '"text"': NULL_ROW,
    "null": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}

STRICT_CASES = {
    '{"id": "a", "rating": 1500, "rated": true}': ("object", "a", 1500, True),
    ' {"id": "12", "list": [1, "]"]}\r\n': ("object", "12", None, None),
    '{"id": "true", "rating": 7}': ("object", "true", 7, None),
    '{"id": "{", "rating": "7"}': ("object", "{", None, None),
    '{"id": 12, "rating": 7.0, "rated": 0}': ("object", *NULL_ROW),
    '{"id": ["a"], "rating": 2147483648}': ("object", *NULL_ROW),
    '{"id": 1e999, "rating": 7}': ("object", None, 7, None),
    "{}": ("object", *NULL_ROW),
    '[{"id": "a"}]': ("not_object", *NULL_ROW),
    '"a"': ("not_object", *NULL_ROW),
    "null": ("not_object", *NULL_ROW),
    "7": ("not_object", *NULL_ROW),
    '{"id": "a"}{"id": "b"}': ("not_json", *NULL_ROW),
    '{"id": "a"},{"id": "b"}': ("not_json", *NULL_ROW),
    '{"id": "a"}]}': ("not_json", *NULL_ROW),
    '{"id": "a"}], "more": [1': ("not_json", *NULL_ROW),
    '{"id": "a"': ("not_json", *NULL_ROW),
    '{"id": "a", "x": NaN}': ("not_json", *NULL_ROW),
    "{'id': 'a'}": ("not_json", *NULL_ROW),
    " ": ("not_json", *NULL_ROW),
    None: ("not_json", *NULL_ROW),
}


def make_text_df(spark, values):
    return literal_table(
        spark, [(value,) for value in values], make_schema(text=STRING)
    )


def parse_cases(spark, parser, cases):
    return {
        row[0]: row[1:]
        for row in parser(make_text_df(spark, cases), F.col("text"), SCHEMA).collect()
    }


@pytest.fixture(scope="module")
def lenient(spark):
    return parse_cases(spark, parse_leniently, LENIENT_CASES)


@pytest.fixture(scope="module")
def strict(spark):
    return parse_cases(spark, parse_strictly, STRICT_CASES)


@pytest.mark.parametrize("text", LENIENT_CASES)
def test_lenient_parsing(lenient, text):
    assert lenient[text] == LENIENT_CASES[text]


@pytest.mark.parametrize("text", STRICT_CASES)
def test_strict_parsing(strict, text):
    assert strict[text] == STRICT_CASES[text]


def generate_corrupted_texts():
    """Yield copies of a valid JSON record with random character insertions and deletions."""
    rng = random.Random(11)
    for _ in range(4000):
        text = '{"id":"a1", "more":[1.5,{"k":null}], "rating":1500, "rated":true}'
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \t0-.ex'])
            text = (
                text[:position] + inserted + text[position + rng.choice([0, 1, 1, 4]) :]
            )
        yield text


def extract_typed_values(document):
    field_types = {"id": str, "rating": int, "rated": bool}
    return [
        document[name] if type(document.get(name)) is field_type else None
        for name, field_type in field_types.items()
    ]


def test_strict_parsing_matches_stdlib_json(spark):
    def parse_with_stdlib(text):
        try:
            value = json.loads(text)
        except ValueError:
            return ("not_json", *NULL_ROW)
        return (
            ("object", *extract_typed_values(value))
            if isinstance(value, dict)
            else ("not_object", *NULL_ROW)
        )

    actual = parse_cases(spark, parse_strictly, generate_corrupted_texts())
    assert {
        text: row for text, row in actual.items() if row != parse_with_stdlib(text)
    } == {}


def test_lenient_parsing_matches_stdlib_json(spark):
    def parse_with_stdlib(text):
        try:
            value, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            return NULL_ROW
        if not isinstance(value, dict):
            return NULL_ROW
        if not isinstance(value.get("id"), str | None):
            value["id"] = json.dumps(value["id"], separators=(",", ":"))
        return tuple(extract_typed_values(value))

    actual = parse_cases(spark, parse_leniently, generate_corrupted_texts())
    assert {
        text: row for text, row in actual.items() if row != parse_with_stdlib(text)
    } == {}


def test_csv_fields_round_trip(spark):
    rng = random.Random(5)
    fields = ["".join(rng.choices('a,," é\\', k=rng.randrange(5))) for _ in range(1500)]
    rows = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows[:250])
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n\n").writerows(
        rows[250:]
    )

    parsed_col = F.transform(
        split_csv_lines(F.col("text")),
        lambda line: F.transform(split_csv_fields(line), csv_value),
    )
    actual = (
        make_text_df(spark, ["\ufeff" + buffer.getvalue()])
        .select(parsed_col)
        .first()[0]
    )
    assert actual == [[field or None for field in row] for row in rows]

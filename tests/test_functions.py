"""Test column expressions against hand-computed values."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from boardwatch.functions.chess import prediction_label, rating_from_text
from boardwatch.functions.numbers import auto_width, floor_to, percent
from boardwatch.functions.times import (
    instant,
    seconds_between,
    to_slot_start,
    to_week_start,
)


def evaluate(spark, function, cases):
    """Map each case (a literal or a tuple of literals) to the result of applying `function`."""
    exprs = [
        function(*map(F.lit, case if isinstance(case, tuple) else [case]))
        for case in cases
    ]
    return dict(zip(cases, spark.range(1).select(exprs).first(), strict=True))


def test_percent_rounds_half_up(spark):
    expected = {
        (1, 3): 33.33,
        (2, 3): 66.67,
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (5, 5): 100.0,
    }
    assert evaluate(spark, percent, expected) == expected


def test_floor_to_returns_bin_lower_bound(spark):
    expected = {
        (49, 50): 0,
        (50, 50): 50,
        (-1, 50): -50,
        (-(2**31), 100): -2_147_483_700,
    }
    assert evaluate(spark, floor_to, expected) == expected


def test_auto_width_returns_smallest_width_covering_range(spark):
    expected = {(7, 7): 1, (0, 100): 1, (0, 101): 2, (0, 2000): 20, (-1, 2000): 50}
    expected[-(2**31), 2**31 - 1] = 50_000_000
    assert evaluate(spark, auto_width, expected) == expected


def test_rating_from_text_accepts_only_ascii_digits_in_range(spark):
    invalid = ["0", "10000", "1500?", " 1500", "1500\n", "-1", "15.0", "２０", "", None]
    expected = {"1500": 1500, "0987": 987, "9": 9} | dict.fromkeys(invalid)
    assert evaluate(spark, rating_from_text, expected) == expected


def test_class_indices_map_to_labels_alphabetically(spark):
    unknown = dict.fromkeys([3.0, -1.0, 0.5, float("nan"), None], "unknown")
    expected = {0.0: "black", 1.0: "draw", 2.0: "white"} | unknown
    assert evaluate(spark, prediction_label, expected) == expected


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    input_df = spark.range(1).select(
        instant(datetime(2024, 3, 10, 2, 44, 0, 250_000)).alias("at")
    )
    result_df = input_df.select(
        to_week_start("at"),
        to_slot_start("at", timedelta(minutes=30)),
        seconds_between(F.col("at"), instant(datetime(2024, 3, 10, 1, 44))),
    )
    assert tuple(result_df.first()) == (
        date(2024, 3, 4),
        datetime(2024, 3, 10, 2, 30),
        -3600.25,
    )

"""Parse and validate responses from the game server's live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.parsing import first_null_field, parse_strictly
from boardwatch.schemas import NESTED_GAME_SCHEMA, select_fields

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Required fields of a feed line. Order matters: only the first invalid field is reported.
REQUIRED_PATHS = (
    "id",
    "speed",
    "status",
    "players.white.user.name",
    "players.black.user.name",
    "players.white.rating",
    "players.black.rating",
)


def is_http_ok() -> Column:
    return F.col("http_status") == HTTP_OK


def explode_feed_lines(polls: DataFrame) -> DataFrame:
    """Explode each poll's `body` into one row per trimmed, non-blank `line`, with its `line_no`."""
    stripped = F.transform(
        F.split("body", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    lines = polls.select(
        "*", F.posexplode(F.array_remove(stripped, "")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1).drop("body")


def validate_feed_lines(polls: DataFrame) -> DataFrame:
    """Parse each line as a nested game. Invalid lines get a `reason` and possibly a `field_name`."""
    lines = parse_strictly(explode_feed_lines(polls), F.col("line"), NESTED_GAME_SCHEMA)
    is_object = F.col("shape") == "object"
    bad_field = F.when(is_http_ok() & is_object, first_null_field(*REQUIRED_PATHS))
    reason = (
        F.when(~is_http_ok(), "http_error")
        .when(~is_object, "not_object")
        .when(F.col("field_name").isNotNull(), "bad_field")
    )
    return lines.withColumn("field_name", bad_field).withColumn("reason", reason)


def extract_game_observations(polls: DataFrame, *fields: str) -> DataFrame:
    """Parse `id` and `fields` from the lines of successful polls, dropping lines with no game id."""
    lines = explode_feed_lines(polls.filter(is_http_ok()))
    games = parse_strictly(
        lines, F.col("line"), select_fields(NESTED_GAME_SCHEMA, "id", *fields)
    )
    return games.filter(F.col("id").isNotNull()).drop("line", "shape")

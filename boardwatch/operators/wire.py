"""The wire format: flat JSON records sent from the collector through the router to the topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.chess import LIVE_STATUSES, is_live
from boardwatch.operators.parsing import (
    first_null_field,
    parse_leniently,
    parse_strictly,
)
from boardwatch.schemas import (
    ENDED_GAME_SCHEMA,
    ENDED_TOPIC,
    ENDED_TYPE,
    LIVE_GAME_SCHEMA,
    LIVE_TOPIC,
    LIVE_TYPE,
    RATINGS,
    RESULT_FIELDS,
    STRING,
    select_fields,
    make_schema,
)

WIRE_FIELDS = ("id", *RESULT_FIELDS, "type")

# The order in which messages were sent.
SEND_ORDER = ("sent_at", "message_id")

# By default, Spark truncates JSON timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def flatten_games(nested_df: DataFrame) -> DataFrame:
    """Flatten the `players` and `opening` structs into columns; missing fields become null."""
    flat_cols = {
        "white": F.col("players.white.user.name"),
        "black": F.col("players.black.user.name"),
        "white_rating": F.col("players.white.rating"),
        "black_rating": F.col("players.black.rating"),
        "opening_name": F.col("opening.name"),
    }
    return nested_df.withColumns(flat_cols).drop("players", "opening")


def to_records(
    games_df: DataFrame, live_statuses: Sequence[str] = LIVE_STATUSES
) -> DataFrame:
    """Add `type` to flattened games and apply the producer's defaults.

    Missing ratings default to 0. Live games get an empty `opening_name` and a null `winner`.
    """
    is_live_game = is_live(live_statuses)
    return games_df.withColumns(
        {
            **{rating: F.coalesce(rating, F.lit(0)) for rating in RATINGS},
            "opening_name": F.when(is_live_game, "").otherwise(F.col("opening_name")),
            "winner": F.when(~is_live_game, F.col("winner")),
            "type": F.when(is_live_game, LIVE_TYPE).otherwise(ENDED_TYPE),
        }
    )


def record_to_json(fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Serialize a record as one JSON line. Null fields are included, except for `winner`."""

    def serialize(field_names: Sequence[str]) -> Column:
        return F.to_json(
            F.struct(*field_names), JSON_OPTIONS | {"ignoreNullFields": "false"}
        )

    json_without_winner = serialize([name for name in fields if name != "winner"])
    return F.when(F.col("winner").isNull(), json_without_winner).otherwise(
        serialize(fields)
    )


def with_topic(events_df: DataFrame) -> DataFrame:
    """Add `topic` by payload type: the ended topic for ended games, otherwise the live topic."""
    parsed_df = parse_leniently(events_df, F.col("payload"), make_schema(type=STRING))
    topic = F.when(F.col("type") == ENDED_TYPE, ENDED_TOPIC).otherwise(LIVE_TOPIC)
    return parsed_df.withColumn("topic", topic).drop("type")


def is_snapshot() -> Column:
    return F.col("topic") == LIVE_TOPIC


def is_result() -> Column:
    return F.col("topic") == ENDED_TOPIC


def decode(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Replace `payload` with the given game fields, which are null where parsing fails."""
    payload_str = F.col("payload").cast("string")
    return parse_leniently(
        messages_df, payload_str, select_fields(ENDED_GAME_SCHEMA, *fields)
    ).drop("payload")


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add the failure `reason` and the invalid `field_name`; both are null for valid messages."""
    payload_str = F.col("payload").cast("string")
    missing_field = first_null_field("id", "speed", "status", "white", "black")
    invalid_rating_field = first_null_field(*RATINGS)
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.is_valid_utf8(payload_str), "not_json")
        .when(F.col("shape") != "object", F.col("shape"))
        .when(missing_field.isNotNull(), "missing_field")
        .when(invalid_rating_field.isNotNull(), "bad_rating")
        .when(
            F.col("topic") != F.when(is_live(), LIVE_TOPIC).otherwise(ENDED_TOPIC),
            "wrong_topic",
        )
    )
    is_field_error = F.col("reason").isin("missing_field", "bad_rating")
    field_name = F.when(is_field_error, F.coalesce(missing_field, invalid_rating_field))
    validated_df = parse_strictly(
        messages_df, payload_str, LIVE_GAME_SCHEMA
    ).withColumn("reason", reason)
    return validated_df.select(
        *messages_df.columns, "reason", field_name.alias("field_name")
    )

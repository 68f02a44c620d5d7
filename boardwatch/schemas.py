"""Schemas for every pipeline stage: feed, exports, intake, topics, indices and training data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = (
    TimestampNTZType()
)  # Timestamps have no time zone and are interpreted as UTC.

# Topic names, and the `type` tags used to route records to them.
LIVE_TOPIC = "real_time"
ENDED_TOPIC = "all_games"
LIVE_TYPE = "real_time"
ENDED_TYPE = "ended"
TOPICS = (LIVE_TOPIC, ENDED_TOPIC)

SIDES = ("white", "black")
RATINGS = ("white_rating", "black_rating")
RESULT_FIELDS = ("speed", "status", *SIDES, *RATINGS, "opening_name", "winner")


def make_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


_SIDE_SCHEMA = make_schema(user=make_schema(name=STRING), rating=INT)
_PLAYERS_SCHEMA = make_schema(white=_SIDE_SCHEMA, black=_SIDE_SCHEMA)
_PAIRING_SCHEMA = make_schema(
    white=STRING, black=STRING, white_rating=INT, black_rating=INT
)

NESTED_GAME_SCHEMA = make_schema(
    id=STRING,
    speed=STRING,
    status=STRING,
    players=_PLAYERS_SCHEMA,
    opening=make_schema(name=STRING),
    winner=STRING,
)
LIVE_GAME_SCHEMA = make_schema(
    make_schema(id=STRING, speed=STRING, status=STRING), _PAIRING_SCHEMA
)
ENDED_GAME_SCHEMA = make_schema(
    make_schema(id=STRING, rated=BOOLEAN, speed=STRING, status=STRING),
    _PAIRING_SCHEMA,
    opening_name=STRING,
    winner=STRING,
)
RESULT_SCHEMA = select_fields(ENDED_GAME_SCHEMA, *RESULT_FIELDS)

TABLE_SCHEMAS = {
    "feed_polls": make_schema(
        poll_id=LONG,
        run_id=LONG,
        channel=STRING,
        polled_at=TIMESTAMP_NTZ,
        http_status=INT,
        body=STRING,
    ),
    "game_exports": make_schema(
        export_id=LONG,
        exported_at=TIMESTAMP_NTZ,
        id=STRING,
        rated=BOOLEAN,
        speed=STRING,
        status=STRING,
        players=_PLAYERS_SCHEMA,
        opening=make_schema(eco=STRING, name=STRING),
        winner=STRING,
        moves=STRING,
    ),
    "intake_events": make_schema(intake_id=LONG, sent_at=TIMESTAMP_NTZ, payload=STRING),
    "topic_messages": make_schema(
        message_id=LONG, topic=STRING, sent_at=TIMESTAMP_NTZ, payload=BINARY
    ),
    "ended_docs": make_schema(
        make_schema(doc_id=LONG, created_at=TIMESTAMP_NTZ), ENDED_GAME_SCHEMA
    ),
    "live_docs": make_schema(
        make_schema(doc_id=LONG, created_at=TIMESTAMP_NTZ, id=STRING, speed=STRING),
        _PAIRING_SCHEMA,
        prediction=DOUBLE,
    ),
    "training_games": make_schema(id=STRING, **dict.fromkeys(RESULT_FIELDS, STRING)),
    "training_files": make_schema(file_id=LONG, file_name=STRING, content=STRING),
    "panel_defs": make_schema(
        panel_id=LONG,
        title=STRING,
        index_pattern=STRING,
        kind=STRING,
        field_name=STRING,
        max_terms=INT,
        other_bucket=BOOLEAN,
        missing_bucket=BOOLEAN,
        bin_width=INT,
    ),
}

INDICES = ("ended_docs", "live_docs")

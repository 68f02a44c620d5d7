"""Readers for raw text files that pollers and producers write to a landing directory.

    feed_polls/channel=NAME/*   one successful live feed response per file
    game_exports/*              one nested game per line
    intake_events/*             one flat record per line

Each file must appear atomically under a new name. Its modification time is its rows' timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from boardwatch.functions.times import to_utc_ntz
from boardwatch.operators.feed import HTTP_OK
from boardwatch.operators.parsing import parse_strictly
from boardwatch.schemas import TABLE_SCHEMAS, STRING, select_fields, make_schema

# Files do not identify the poller run that wrote them, so they all share one run ID.
_RUN_ID = 0


def stream_landing(reader: DataStreamReader, folder: str, table: str) -> DataFrame:
    """Stream the raw files for one of the `LANDING_TABLES`, omitting its leading ID column.

    An `origin` column replaces the ID and orders the files and the splits of large files.
    """
    return _READERS[table](reader, f"{folder}/{table}").select(
        *TABLE_SCHEMAS[table].names[1:], "origin"
    )


def _read_polls(reader: DataStreamReader, path: str) -> DataFrame:
    files_df = reader.schema(make_schema(value=STRING, channel=STRING)).text(
        path, wholetext=True
    )
    constant_cols = {
        "run_id": F.lit(_RUN_ID).cast("long"),
        "http_status": F.lit(HTTP_OK),
    }
    return (
        _with_file_metadata(files_df, "polled_at")
        .withColumns(constant_cols)
        .withColumnRenamed("value", "body")
    )


def _read_exports(reader: DataStreamReader, path: str) -> DataFrame:
    _, time_col, *game_fields = TABLE_SCHEMAS["game_exports"].names
    lines_df = _with_file_metadata(reader.text(path), time_col)
    return parse_strictly(
        lines_df,
        F.col("value"),
        select_fields(TABLE_SCHEMAS["game_exports"], *game_fields),
    )


def _read_intake_events(reader: DataStreamReader, path: str) -> DataFrame:
    return _with_file_metadata(reader.text(path), "sent_at").withColumnRenamed(
        "value", "payload"
    )


def _with_file_metadata(df: DataFrame, time_col: str) -> DataFrame:
    modified_at = to_utc_ntz(F.col("_metadata.file_modification_time")).alias(time_col)
    origin = F.struct(modified_at, "_metadata.file_path", "_metadata.file_block_start")
    return df.select("*", modified_at, origin.alias("origin"))


_READERS = {
    "feed_polls": _read_polls,
    "game_exports": _read_exports,
    "intake_events": _read_intake_events,
}
LANDING_TABLES = tuple(_READERS)

"""Collector jobs that convert feed responses and game exports to flat JSON records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import LIVE_STATUSES, is_live
from boardwatch.operators.feed import (
    REQUIRED_PATHS,
    validate_feed_lines,
    extract_game_observations,
)
from boardwatch.operators.joins import lookup
from boardwatch.operators.parsing import first_null_field
from boardwatch.operators.picks import top_n_per_key
from boardwatch.operators.wire import (
    JSON_OPTIONS,
    flatten_games,
    record_to_json,
    to_records,
)
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    INT,
    LIVE_GAME_SCHEMA,
    LONG,
    RESULT_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.session import cached, cut_lineage, run_concurrently
from boardwatch.sinks.streams import FileSink
from boardwatch.sinks.tables import AppendTable, DayPartitionedTable, days_of
from boardwatch.streaming.homes import (
    split_rows_and_games,
    union_rows_and_games,
    aggregate_by_game,
)
from boardwatch.streaming.job import AppendJob, MergeJob

LIVE_RECORD_SCHEMA = make_schema(
    make_schema(poll_id=LONG, line_no=INT, channel=STRING, polled_at=TIMESTAMP_NTZ),
    LIVE_GAME_SCHEMA,
    opening_name=STRING,
    type=STRING,
)
_EXPORT_SCHEMA = make_schema(
    make_schema(id=STRING, export_id=LONG, exported_at=TIMESTAMP_NTZ), RESULT_SCHEMA
)
ENDED_RECORD_SCHEMA = make_schema(_EXPORT_SCHEMA, type=STRING)

_LINE_SCHEMA = make_schema(value=STRING)


def live_feed_collect(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    live_statuses: Sequence[str] = LIVE_STATUSES,
) -> DataFrame:
    """Convert feed responses to flat live records, one per poll and in-progress game."""
    return LiveCollector(spark, options, live_statuses).run(data_dir)


def ended_game_collect(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    live_statuses: Sequence[str] = LIVE_STATUSES,
) -> DataFrame:
    """Track each game observed in the feed and emit its result once an export shows it ended."""
    return EndedCollector(spark, options, live_statuses).run(data_dir)


class LiveCollector(AppendJob):
    """Writes JSON lines to `live_records`: games to `kind=record`, invalid lines to `kind=faulty`.

    Both partitions are produced in a single pass over the feed and committed together.
    """

    reads = ("feed_polls",)
    table = "live_records"
    schema = make_schema(
        LIVE_RECORD_SCHEMA, reason=STRING, field_name=STRING, line=STRING, kind=STRING
    )

    def __init__(
        self,
        spark: SparkSession,
        options: RunOptions = RunOptions(),
        live_statuses: Sequence[str] = LIVE_STATUSES,
    ):
        super().__init__(spark, options)
        self._live_statuses = live_statuses

    def default_sink(self) -> FileSink:
        return FileSink(self.path(self.table), "json", ("kind",))

    def transform(self, polls_df: DataFrame) -> DataFrame:
        is_invalid = F.col("reason").isNotNull()
        live_or_invalid_df = validate_feed_lines(polls_df).filter(
            is_invalid | is_live(self._live_statuses)
        )
        records_df = to_records(flatten_games(live_or_invalid_df), self._live_statuses)
        game_fields = [*LIVE_GAME_SCHEMA.names, "opening_name", "type"]
        return records_df.withColumns(
            {
                **{name: F.when(~is_invalid, F.col(name)) for name in game_fields},
                "line": F.when(is_invalid, F.col("line")),
                "kind": F.when(is_invalid, "faulty").otherwise("record"),
            }
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(F.col("kind") == "record")
            .select(*LIVE_RECORD_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        invalid_df = super().result().filter(F.col("kind") == "faulty")
        return invalid_df.select("poll_id", "line_no", "reason", "field_name", "line")

    def json_lines(self) -> DataFrame:
        """Stream the records as JSON strings in the `value` column."""
        text_sink = replace(self.sink, form="text")
        lines_df = text_sink.load(
            self.spark.readStream, make_schema(_LINE_SCHEMA, kind=STRING)
        )
        return lines_df.filter(F.col("kind") == "record").drop("kind")


class EndedCollector(MergeJob):
    """Writes each game's first ended export since it was observed to `ended_records` as JSON lines.

    Spark's state store tracks when each game was first observed and last exported as ended.
    `waiting` buffers the valid exports of games not yet emitted, so a late-arriving poll can still
    trigger their output, and holds an ID-only marker row for each emitted game. Exports missing a
    required field are written to `quarantine`.
    """

    reads = ("feed_polls", "game_exports")
    paces_all = True
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        options: RunOptions = RunOptions(),
        live_statuses: Sequence[str] = LIVE_STATUSES,
    ):
        super().__init__(spark, options)
        self._live_statuses = live_statuses
        self.waiting = DayPartitionedTable(
            spark, self.path("waiting"), make_schema(_EXPORT_SCHEMA, day=DATE)
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), make_schema(_EXPORT_SCHEMA, missing=STRING)
        )
        self.records = AppendTable(
            spark, self.path("ended_records"), _LINE_SCHEMA, "text"
        )

    def prepare(self, polls_df: DataFrame, exports_df: DataFrame) -> DataFrame:
        ended_df = exports_df.filter(~is_live(self._live_statuses))
        checked_df = ended_df.withColumn("missing", first_null_field(*REQUIRED_PATHS))
        flattened_df = flatten_games(checked_df).select(
            *_EXPORT_SCHEMA.names, "missing"
        )
        valid_df = flattened_df.filter(F.col("missing").isNull()).select(
            "id", "exported_at"
        )
        observations_df = extract_game_observations(polls_df).select("id", "polled_at")
        games_df = aggregate_by_game(
            observations_df.unionByName(valid_df, allowMissingColumns=True),
            F.coalesce("polled_at", "exported_at"),
            F.min("polled_at").alias("tracked_since"),
            F.max("exported_at").alias("last_exported"),
        )
        return union_rows_and_games(
            flattened_df, games_df.filter(F.col("last_exported").isNotNull())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            incoming_df, games_df = split_rows_and_games(batch)
            valid_df = incoming_df.filter(F.col("missing").isNull()).select(
                *_EXPORT_SCHEMA.names
            )
            existing_df = self.waiting.read(
                days_of(games_df) if self.waiting.days() else []
            ).drop("day")
            has_ended = F.col("last_exported") >= F.col("tracked_since")
            eligible_since = F.when(has_ended, F.col("tracked_since")).alias("since")
            game_partitions_df = games_df.select("id", "day", eligible_since)
            # This join is reused for both the output records and the pending exports.
            exports_df = cut_lineage(
                lookup(valid_df.union(existing_df), game_partitions_df, ["id"], "inner")
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(
                    batch_id, incoming_df.dropna(subset="missing")
                ),
                lambda: self.records.append(batch_id, self._new_records(exports_df)),
            )
            emitted_df = games_df.filter(has_ended).select("id", "day")
            pending_df = exports_df.filter(F.col("since").isNull())
            updates_df = pending_df.unionByName(emitted_df, allowMissingColumns=True)
            self.waiting.replace(batch_id, updates_df, games_df.select("day", "id"))

    def is_applied(self, batch_id: int) -> bool:
        return self.waiting.has(batch_id)

    def result(self) -> DataFrame:
        parsed_record = F.from_json("value", ENDED_RECORD_SCHEMA, JSON_OPTIONS)
        return (
            self.records.read().select(parsed_record.alias("record")).select("record.*")
        )

    def json_lines(self) -> DataFrame:
        """Stream the records as JSON strings in the `value` column."""
        return self.records.stream()

    def _new_records(self, exports_df: DataFrame) -> DataFrame:
        """Return each game's first export at or after its first observation (`since`) as JSON.

        An ID-only marker row sorts first, which prevents a game from being emitted twice.
        """
        is_eligible = F.coalesce("exported_at", "since") >= F.col("since")
        earliest_df = top_n_per_key(
            exports_df.filter(is_eligible), ["id"], ["exported_at", "export_id"], 1
        )
        ended_df = to_records(
            earliest_df.filter(F.col("export_id").isNotNull()), self._live_statuses
        )
        return ended_df.select(record_to_json(ENDED_RECORD_SCHEMA.names).alias("value"))

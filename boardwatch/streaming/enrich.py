"""Streaming joins that enrich live snapshots with game results and player history."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day, seconds_between
from boardwatch.operators.games import get_head_to_head_games
from boardwatch.operators.joins import StaticTable
from boardwatch.operators.picks import first_row_per_key
from boardwatch.operators.timeline import RemainingMin, Timeline
from boardwatch.operators.wire import SEND_ORDER, decode, is_result, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    DOUBLE,
    INT,
    LIVE_TOPIC,
    LONG,
    RATINGS,
    SIDES,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.session import cached, cut_lineage, run_concurrently
from boardwatch.sinks.tables import AppendTable, DayPartitionedTable, days_of
from boardwatch.sources.tables import read_games
from boardwatch.streaming.job import MergeJob

# Join window: the maximum delay between a snapshot and its result.
MAX_RESULT_WAIT = timedelta(hours=2)

_SNAPSHOT_SCHEMA = make_schema(
    message_id=LONG,
    id=STRING,
    sent_at=TIMESTAMP_NTZ,
    white_rating=INT,
    black_rating=INT,
)
_RESULT_SCHEMA = make_schema(
    id=STRING, sent_at=TIMESTAMP_NTZ, message_id=LONG, status=STRING, winner=STRING
)
_MATCH_SCHEMA = make_schema(
    _SNAPSHOT_SCHEMA,
    result_message_id=LONG,
    status=STRING,
    winner=STRING,
    seconds_to_result=DOUBLE,
)

_PLAYER_PAIR_KEY = ("player_a", "player_b")
_ENRICHED_SCHEMA = make_schema(
    make_schema(message_id=LONG, id=STRING, white=STRING, black=STRING),
    make_schema(white_games=LONG, black_games=LONG),
    make_schema(meetings=LONG, white_player_wins=LONG, black_player_wins=LONG),
)


def stream_live_result_join(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Join each live snapshot to its game's first result within the next two hours."""
    return ResultMatcher(spark, options).run(data_dir)


def stream_live_head_to_head(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Enrich each live snapshot with its players' game counts and head-to-head record."""
    return HistoryEnricher(spark, options, read_games(spark, data_dir)).run(data_dir)


class ResultMatcher(MergeJob):
    """Upserts every snapshot into `matches`, with null result columns until it is matched.

    A stream-stream join would pair each snapshot with every duplicate of its result and drop late
    rows, so this job uses a forward as-of join instead. A stored snapshot is matched again whenever
    a result for its game arrives within its join window. Snapshots and results are partitioned by
    send date, and each batch reads only the partitions that overlap the window.
    """

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.results = DayPartitionedTable(
            spark, self.path("results"), make_schema(_RESULT_SCHEMA, day=DATE)
        )
        self.matches = DayPartitionedTable(
            spark, self.path("matches"), make_schema(_MATCH_SCHEMA, day=DATE)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        games = decode(messages, "id", *RATINGS, "status", "winner")
        return games.filter(F.col("id").isNotNull()).withColumn(
            "day", to_day("sent_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sent_at = F.col("sent_at")
        with cached(batch) as messages:
            results = messages.filter(is_result()).select(*_RESULT_SCHEMA.names, "day")
            self.results.merge(batch_id, results, self._first_per_instant)
            days = days_of(results, sent_at - MAX_RESULT_WAIT, sent_at)
            affected_snapshots = self.matches.read(days, results.select("id")).select(
                *_SNAPSHOT_SCHEMA.names
            )
            new_snapshots = messages.filter(is_snapshot()).select(
                *_SNAPSHOT_SCHEMA.names
            )
            snapshots = cut_lineage(affected_snapshots.union(new_snapshots))
        days = days_of(snapshots, sent_at, sent_at + MAX_RESULT_WAIT)
        matches = cut_lineage(
            _match_snapshots_to_results(
                snapshots, self.results.read(days, snapshots.select("id"))
            )
        )
        self.matches.replace(batch_id, matches, matches.select("day", "message_id"))

    def is_applied(self, batch_id: int) -> bool:
        return self.matches.has(batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("sent_at", "day")

    @staticmethod
    def _first_per_instant(results: DataFrame) -> DataFrame:
        return first_row_per_key(results, ["id", "sent_at"], ["message_id"])


def _match_snapshots_to_results(snapshots: DataFrame, results: DataFrame) -> DataFrame:
    result_events = results.select(
        "id", *SEND_ORDER, F.struct(*_RESULT_SCHEMA.names[1:]).alias("result")
    )
    events = snapshots.unionByName(result_events, allowMissingColumns=True)
    events = events.withColumn("is_result", F.col("result").isNotNull())
    timeline = Timeline.of(events, ["id"], ["sent_at", "is_result", "message_id"])
    with_next_result = timeline.scan(next=RemainingMin("result")).rows.filter(
        ~F.col("is_result")
    )
    match = F.when(
        F.col("next.sent_at") <= F.col("sent_at") + MAX_RESULT_WAIT, F.col("next")
    )
    return with_next_result.select(
        *_SNAPSHOT_SCHEMA.names,
        match["message_id"].alias("result_message_id"),
        match["status"].alias("status"),
        match["winner"].alias("winner"),
        seconds_between(F.col("sent_at"), match["sent_at"]).alias("seconds_to_result"),
        to_day("sent_at").alias("day"),
    )


class HistoryEnricher(MergeJob):
    """Appends snapshots to `enriched`. The ended `games` are aggregated once, on first use."""

    topics = (LIVE_TOPIC,)

    def __init__(self, spark: SparkSession, options: RunOptions, games: DataFrame):
        super().__init__(spark, options)
        self.enriched = AppendTable(spark, self.path("enriched"), _ENRICHED_SCHEMA)
        self._games = games

    def prepare(self, messages: DataFrame) -> DataFrame:
        snapshots = decode(messages.filter(is_snapshot()), "id", *SIDES)
        # If one name is null, both key columns take the other name, which matches no stored pair.
        pair_key = [
            F.least(*SIDES).alias("player_a"),
            F.greatest(*SIDES).alias("player_b"),
        ]
        return snapshots.select("message_id", "id", *SIDES, *pair_key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        player_counts, pair_stats = self._history
        with cached(batch):
            enriched = batch.transform(pair_stats.lookup_for(batch))
            for side in SIDES:
                side_counts = player_counts.renamed(player=side, count=f"{side}_games")
                enriched = enriched.transform(side_counts.lookup_for(batch))
                wins = F.when(F.col(side) == F.col("player_a"), F.col("a_wins"))
                enriched = enriched.withColumn(
                    f"{side}_player_wins", wins.otherwise(F.col("b_wins"))
                )
            self.enriched.append(batch_id, enriched.fillna(0))

    def is_applied(self, batch_id: int) -> bool:
        return self.enriched.has(batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read()

    @cached_property
    def _history(self) -> list[StaticTable]:
        """Lookup tables of game counts per player and head-to-head statistics per pair."""
        games = cut_lineage(self._games.select(*SIDES, "outcome"))
        players = games.select(
            F.explode(F.array_distinct(F.array(*SIDES))).alias("player")
        )
        by_pair = get_head_to_head_games(games).groupBy(*_PLAYER_PAIR_KEY)
        pair_stats = by_pair.agg(
            F.count("*").alias("meetings"),
            F.count_if(F.col("result") == "a").alias("a_wins"),
            F.count_if(F.col("result") == "b").alias("b_wins"),
        )
        return run_concurrently(
            self.spark,
            lambda: StaticTable.of(players.groupBy("player").count(), ["player"]),
            lambda: StaticTable.of(pair_stats, _PLAYER_PAIR_KEY),
        )

"""Sessionization of player activity on the live topic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day, to_slot_start
from boardwatch.operators.wire import decode, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    LIVE_TOPIC,
    LONG,
    SIDES,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.session import cached, cut_lineage
from boardwatch.sinks.tables import DayPartitionedTable, days_of
from boardwatch.streaming.homes import (
    split_rows_and_games,
    with_partition_day,
    union_rows_and_games,
    aggregate_by_game,
)
from boardwatch.streaming.job import MergeJob

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

_ACTIVITY_SCHEMA = make_schema(
    first_at=TIMESTAMP_NTZ, last_at=TIMESTAMP_NTZ, appearances=LONG
)
_VISIT_SCHEMA = make_schema(
    make_schema(player=STRING, id=STRING, slot=TIMESTAMP_NTZ), _ACTIVITY_SCHEMA
)
_SLOT_SCHEMA = make_schema(
    make_schema(player=STRING, slot=TIMESTAMP_NTZ, earlier_slot=TIMESTAMP_NTZ),
    _ACTIVITY_SCHEMA,
    games=LONG,
)
_SESSION_SCHEMA = make_schema(
    player=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    appearances=LONG,
    games=LONG,
)


def stream_player_sessions(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Group each player's appearances on the live topic into playing sessions."""
    return PlayerSessions(spark, options).run(data_dir)


class PlayerSessions(MergeJob):
    """Maintains `sessions`, including open ones. A late message may extend a session or merge two.

    Each day is bucketed into slots of length `SESSION_GAP`, so a slot never spans two sessions.
    `visits` aggregates a player's appearances per game and slot. `slots` counts those visits by
    slot and `earlier_slot`, the previous slot in which the same game was seen. A session's distinct
    game count is then the number of its visits with no earlier slot in that session. Sessions can
    therefore be derived from `slots` alone, whose row count per player scales with the time range
    rather than the number of games.

    Visits are partitioned by their game's partition day, slots by their own day, and sessions by
    their end day. A batch reads the last two only from the day of its oldest message onward.

    Spark's built-in session windows would process all of a player's appearances in a single task
    and could not count distinct games.
    """

    topics = (LIVE_TOPIC,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.visits = DayPartitionedTable(
            spark, self.path("visits"), make_schema(_VISIT_SCHEMA, day=DATE)
        )
        self.slots = DayPartitionedTable(
            spark, self.path("slots"), make_schema(_SLOT_SCHEMA, day=DATE)
        )
        self.sessions = DayPartitionedTable(
            spark, self.path("sessions"), make_schema(_SESSION_SCHEMA, day=DATE)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        appearances = decode(messages.filter(is_snapshot()), "id", *SIDES).select(
            F.explode(F.array_distinct(F.array(*SIDES))).alias("player"),
            "id",
            to_slot_start("sent_at", SESSION_GAP).alias("slot"),
            F.col("sent_at").alias("first_at"),
            F.col("sent_at").alias("last_at"),
            F.lit(1).alias("appearances"),
        )
        valid_appearances = appearances.filter(F.col("player").isNotNull())
        games = aggregate_by_game(
            decode(messages.filter(is_snapshot()), "id"), F.col("sent_at")
        )
        return union_rows_and_games(valid_appearances, games)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            appearances, games = split_rows_and_games(batch)
            new_visits = cut_lineage(
                _aggregate_by_visit(with_partition_day(appearances, games))
            )
        existing_visits = self.visits.read(
            days_of(new_visits), new_visits.select("player", "id")
        )
        slot_deltas = _compute_slot_deltas(new_visits, existing_visits).withColumn(
            "day", to_day("slot")
        )
        slot_deltas = cut_lineage(_aggregate_by_slot(slot_deltas))
        # Write downstream tables first, so a replay sees their upstream tables unchanged.
        if not self.sessions.has(batch_id) and (days := days_of(slot_deltas)):
            self._update_sessions(batch_id, slot_deltas, min(days))
        self.slots.merge(batch_id, slot_deltas, _aggregate_by_slot)
        self.visits.merge(
            batch_id, new_visits.filter(F.col("id").isNotNull()), _aggregate_by_visit
        )

    def is_applied(self, batch_id: int) -> bool:
        return self.visits.has(batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("day")

    def _update_sessions(
        self, batch_id: int, slot_deltas: DataFrame, start_day: date
    ) -> None:
        """Recompute the affected players' sessions from the beginning of `start_day` onward.

        A session that started earlier can only grow. Its stored row is used in place of the slots
        it already covers, so those are not rescanned even if the session never ends.
        """
        players = slot_deltas.select("player")
        cutoff = F.lit(start_day).cast(TIMESTAMP_NTZ)
        recent_days = [
            day for day in self.sessions.days() if (day - start_day).days >= -1
        ]
        stored = self.sessions.read(recent_days, players)
        outdated = cut_lineage(
            stored.filter(F.col("session_end") + SESSION_GAP >= cutoff)
        )
        carryover_sessions = outdated.filter(F.col("session_start") < cutoff)

        slots = self.slots.read(
            [day for day in self.slots.days() if day >= start_day], players
        )
        is_counted = (F.col("first_at") <= F.col("session_end")).eqNullSafe(True)
        session_ends = carryover_sessions.select("player", "session_end")
        uncounted_slots = (
            slots.join(session_ends, "player", "left")
            .filter(~is_counted)
            .drop("session_end")
        )
        carryover_slots = carryover_sessions.withColumnsRenamed(
            {"session_start": "first_at", "session_end": "last_at"}
        )
        combined_slots = uncounted_slots.unionByName(slot_deltas).unionByName(
            carryover_slots, allowMissingColumns=True
        )
        sessions = cut_lineage(
            _sessionize(combined_slots).withColumn("day", to_day("session_end"))
        )
        self.sessions.replace(
            batch_id, sessions, outdated.select("day", "player", "session_start")
        )


def _aggregate_by_visit(visits: DataFrame, *also: Column) -> DataFrame:
    return visits.groupBy("player", "id", "slot", "day").agg(*_activity_aggs(), *also)


def _aggregate_by_slot(slots: DataFrame) -> DataFrame:
    games = F.sum("games").alias("games")
    return slots.groupBy("player", "slot", "earlier_slot", "day").agg(
        *_activity_aggs(), games
    )


def _compute_slot_deltas(
    new_visits: DataFrame, existing_visits: DataFrame
) -> DataFrame:
    """Compute the deltas to `slots`. A late visit may change an existing visit's `earlier_slot`."""
    counted_visits = existing_visits.withColumns(
        {"appearances": F.lit(0), "known_slot": F.col("slot")}
    )
    combined_visits = new_visits.unionByName(
        counted_visits, allowMissingColumns=True
    ).repartition("player", "id")
    preceding_window = _preceding_rows_window(["player", "id"], "slot")
    visits = _aggregate_by_visit(
        combined_visits, F.max("known_slot").alias("known_slot")
    ).withColumns(
        {
            "follows": F.max("slot").over(preceding_window),
            "followed": F.max("known_slot").over(preceding_window),
        }
    )

    game_count = F.col("id").isNotNull().cast("long")
    addition = F.struct(
        F.col("follows").alias("earlier_slot"), game_count.alias("games")
    )
    retraction = F.struct(
        F.col("followed").alias("earlier_slot"), (-game_count).alias("games")
    )
    is_existing = F.col("known_slot").isNotNull()
    deltas = F.when(is_existing, F.array(addition, retraction)).otherwise(
        F.array(addition)
    )
    return (
        visits.filter(
            (F.col("appearances") > 0) | ~F.col("follows").eqNullSafe(F.col("followed"))
        )
        .select("*", F.inline(deltas))
        .withColumn(
            "appearances", F.when(F.col("games") < 0, 0).otherwise(F.col("appearances"))
        )
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    last_seen = F.max("last_at").over(_preceding_rows_window(["player"], "first_at"))
    is_same_session = (F.col("first_at") <= last_seen + SESSION_GAP).eqNullSafe(True)
    cumulative_window = Window.partitionBy("player").orderBy("first_at")
    is_duplicate_game = F.col("earlier_slot") + SESSION_GAP > F.col("session_start")
    return (
        slots.withColumn("opened_at", F.when(~is_same_session, F.col("first_at")))
        .withColumn("session_start", F.max("opened_at").over(cumulative_window))
        .groupBy("player", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("appearances").alias("appearances"),
            F.sum(F.when(is_duplicate_game, 0).otherwise(F.col("games"))).alias(
                "games"
            ),
        )
    )


def _preceding_rows_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _activity_aggs() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("appearances").alias("appearances"),
    ]

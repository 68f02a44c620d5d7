"""Inactivity alerts for live games."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import instant, to_slot_start
from boardwatch.operators.joins import lookup
from boardwatch.operators.wire import decode, is_result, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, make_schema
from boardwatch.session import cached, cut_lineage
from boardwatch.sinks.tables import DayPartitionedTable, VersionedStore
from boardwatch.streaming.clock import EventTimeClock
from boardwatch.streaming.homes import (
    split_rows_and_games,
    with_partition_day,
    union_rows_and_games,
    aggregate_by_game,
)
from boardwatch.streaming.job import MergeJob

TIMEOUT = timedelta(minutes=30)

_SLOT_SCHEMA = make_schema(
    id=STRING,
    slot=TIMESTAMP_NTZ,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    snapshots=LONG,
    ended_at=TIMESTAMP_NTZ,
    day=DATE,
)
_TIMEOUT_SCHEMA = make_schema(
    id=STRING,
    silent_since=TIMESTAMP_NTZ,
    expired_at=TIMESTAMP_NTZ,
    snapshots=LONG,
    day=DATE,
)


def stream_stale_games(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Raise an alert when a live game is inactive for 30 minutes without a result."""
    return StaleGameDetector(spark, options).run(data_dir)


class StaleGameDetector(MergeJob):
    """Records in `alerts` each period of inactivity that exceeds the timeout.

    A timeout stays in `pending`, which holds only games in progress, until event time passes its
    expiry. It is retracted if a late message invalidates it. `slots` aggregates each game's
    messages per time slot. A slot is as long as the timeout, so only its last snapshot can time
    out, and even a game that never ends has at most 48 rows per day.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.slots = DayPartitionedTable(spark, self.path("slots"), _SLOT_SCHEMA)
        self.alerts = DayPartitionedTable(spark, self.path("alerts"), _TIMEOUT_SCHEMA)
        self.pending = VersionedStore(spark, self.path("pending"))
        self.clock = EventTimeClock(spark, self.path("clock"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        sent_at = F.col("sent_at")
        events = decode(messages, "id").select(
            "id",
            "sent_at",
            to_slot_start("sent_at", TIMEOUT).alias("slot"),
            F.when(is_snapshot(), sent_at).alias("first_at"),
            F.when(is_snapshot(), sent_at).alias("last_at"),
            is_snapshot().cast("long").alias("snapshots"),
            F.when(is_result(), sent_at).alias("ended_at"),
        )
        return union_rows_and_games(events, aggregate_by_game(events, sent_at))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            events, games = split_rows_and_games(batch)
            max_event_time, days = batch.agg(
                F.max("sent_at"), F.collect_set("day")
            ).first()
            slot_updates = with_partition_day(
                events.filter(F.col("id").isNotNull()), games
            )
            self.slots.merge(batch_id, slot_updates, _add_up)

            unchanged_timeouts = lookup(
                self.pending.read(_TIMEOUT_SCHEMA),
                games.select("id"),
                ["id"],
                "left_anti",
            )
            recomputed_timeouts = _find_timeouts(
                self.slots.read(days, games.select("id"))
            )
            timeouts = cut_lineage(recomputed_timeouts.unionByName(unchanged_timeouts))
            is_expired = F.col("expired_at") < F.greatest(
                *map(instant, (self.clock.now(), max_event_time))
            )
            self.alerts.replace(
                batch_id, timeouts.filter(is_expired), games.select("day", "id")
            )
        if not self.pending.has(batch_id):
            self.pending.add(timeouts.filter(~is_expired).write.parquet, batch_id)
        self.clock.advance(batch_id, max_event_time)

    def is_applied(self, batch_id: int) -> bool:
        return self.clock.has(batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


def _add_up(slots: DataFrame) -> DataFrame:
    return slots.groupBy("day", "id", "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("snapshots").alias("snapshots"),
        F.min("ended_at").alias("ended_at"),
    )


def _find_timeouts(slots: DataFrame) -> DataFrame:
    """Find snapshots that are not followed by another snapshot or a result within the timeout."""
    game_window = Window.partitionBy("id")
    # Result-only slots sort first (null `first_at`), so they are never picked as the next snapshot.
    ordered_window = game_window.orderBy("first_at")
    next_event_at = F.least(
        F.lead("first_at").over(ordered_window), F.min("ended_at").over(game_window)
    )
    timeouts = slots.select(
        "id",
        "day",
        F.col("last_at").alias("silent_since"),
        (F.col("last_at") + TIMEOUT).alias("expired_at"),
        F.sum("snapshots").over(ordered_window).alias("snapshots"),
        next_event_at.alias("next_sign"),
    )
    no_event_before_expiry = F.col("next_sign").isNull() | (
        F.col("next_sign") > F.col("expired_at")
    )
    return timeouts.filter(
        F.col("silent_since").isNotNull() & no_event_before_expiry
    ).drop("next_sign")

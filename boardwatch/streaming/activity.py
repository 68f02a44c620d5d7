"""Sliding-window activity metrics per topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day, to_slot_start
from boardwatch.operators.wire import decode
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    INT,
    LONG,
    RATINGS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.sinks.tables import DayPartitionedTable
from boardwatch.streaming.homes import with_batch_time
from boardwatch.streaming.job import MergeJob

WINDOW_DURATION = timedelta(minutes=15)
SLIDE_DURATION = timedelta(minutes=5)

_WINDOW_KEY = ("topic", "window_start")
_WINDOW_SCHEMA = make_schema(
    topic=STRING,
    window_start=TIMESTAMP_NTZ,
    messages=LONG,
    without_id=LONG,
    games=LONG,
    top_rating=INT,
)


def stream_activity_windows(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Aggregate activity per topic over 15-minute windows that slide every 5 minutes."""
    return ActivityWindows(spark, options).run(data_dir)


class ActivityWindows(MergeJob):
    """Maintains exact aggregates in `windows`, including distinct games, however late data arrives.

    Spark's state store tracks each window's games to detect new ones, and aggregates each batch's
    messages separately. Both sets of deltas are then merged into the stored windows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.windows = DayPartitionedTable(
            spark, self.path("windows"), make_schema(_WINDOW_SCHEMA, day=DATE)
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        window_starts = [
            F.col("pane") - SLIDE_DURATION * i
            for i in range(WINDOW_DURATION // SLIDE_DURATION)
        ]
        # Each message contributes once to the batch totals (null `game`) and once to its game.
        is_batch_total = F.col("game").isNull()
        is_new_game = ~is_batch_total & (F.min("batch_time") == F.max("batch_time"))
        deltas_df = (
            with_batch_time(decode(messages_df, "id", *RATINGS))
            .withColumn("pane", to_slot_start("sent_at", SLIDE_DURATION))
            .withColumn("window_start", F.explode(F.array(window_starts)))
            .withColumn("game", F.explode(F.array_distinct(F.array(F.lit(None), "id"))))
            .groupBy(
                *_WINDOW_KEY,
                "game",
                F.when(is_batch_total, F.col("batch_time")).alias("batch"),
            )
            .agg(
                F.count_if(is_batch_total).alias("messages"),
                F.count_if(F.col("id").isNull()).alias("without_id"),
                is_new_game.cast("long").alias("games"),
                F.max(F.greatest(*RATINGS)).alias("top_rating"),
            )
        )
        return deltas_df.select(
            *_WINDOW_SCHEMA.names, to_day("window_start").alias("day")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.merge(batch_id, batch, _aggregate_by_window)

    def is_applied(self, batch_id: int) -> bool:
        return self.windows.has(batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("messages", "without_id", "games")
    ]
    return rows.groupBy("day", *_WINDOW_KEY).agg(
        *sum_exprs, F.max("top_rating").alias("top_rating")
    )

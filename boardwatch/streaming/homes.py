"""Stable partition keys for looking up a game's stored rows without a full table scan.

A game's partition day is the date of its earliest row in the first batch that contained it. It
never changes and is kept in Spark's state store, keyed by game id. Per-game tables are partitioned
by it, so a batch reads only its own games' partitions, regardless of history size or late data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.joins import lookup


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add `batch_time`, which increases with each micro-batch and is stable across replays."""
    return rows.withColumn("batch_time", F.current_timestamp())


def aggregate_by_game(
    rows: DataFrame, event_time: Column, *agg_exprs: Column, rank: Column | None = None
) -> DataFrame:
    """Compute each game's running aggregates and partition `day`, for use in update mode.

    Args:
        event_time: The timestamp of each row.
        rank: Priority for choosing the partition day within the first batch. The lowest rank
            takes precedence, and `event_time` breaks ties.
    """
    sort_cols = [
        F.col("batch_time"),
        *([] if rank is None else [rank]),
        event_time.cast("date").alias("day"),
    ]
    by_game = with_batch_time(rows.filter(F.col("id").isNotNull())).groupBy("id")
    return by_game.agg(F.min(F.struct(*sort_cols))["day"].alias("day"), *agg_exprs)


def union_rows_and_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Union `rows` and the aggregated `games` into one stream, where only games have a `day`."""
    # `games` must come first: Spark cannot cache a batch whose first union branch has been pruned.
    return games.unionByName(rows, allowMissingColumns=True)


def split_rows_and_games(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a cached micro-batch from `union_rows_and_games` back into rows and games."""
    return batch.filter(F.col("day").isNull()).drop("day"), batch.filter(
        F.col("day").isNotNull()
    )


def with_partition_day(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Add the game's partition `day` to each row, or null if the row has no id."""
    return lookup(rows, games.select("id", "day"), ["id"])

"""Game lifecycle and concurrency reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day, seconds_between, to_slot_start
from boardwatch.operators.picks import top_n_per_key
from boardwatch.operators.timeline import RunningSum, Timeline
from boardwatch.sources.tables import read_table


def game_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's snapshots with its results, and flag games that are missing either.

    `state` is 'complete', 'no_result' or 'never_live'. Snapshots are deduplicated by game and
    timestamp.
    """
    has_id = F.col("id").isNotNull()
    live_df = (
        read_table(spark, data_dir, "live_docs")
        .filter(has_id)
        .select("id", "created_at")
        .transform(_deduplicate_snapshots)
        .withColumn("is_snapshot", F.lit(True))
    )
    ended_df = (
        read_table(spark, data_dir, "ended_docs")
        .filter(has_id)
        .select(
            "id", F.col("created_at").alias("ended_at"), F.lit(True).alias("is_result")
        )
    )
    by_game = live_df.unionByName(ended_df, allowMissingColumns=True).groupBy("id")
    games_df = by_game.agg(
        F.count_if("is_snapshot").alias("snapshots"),
        *_first_and_last_seen_aggs(),
        F.count_if("is_result").alias("results"),
        F.min("ended_at").alias("ended_at"),
    )
    state = (
        F.when(F.col("results") == 0, "no_result")
        .when(F.col("snapshots") == 0, "never_live")
        .otherwise("complete")
    )
    return games_df.select(
        "id",
        state.alias("state"),
        "snapshots",
        "first_seen",
        "last_seen",
        "results",
        "ended_at",
        seconds_between(F.col("first_seen"), F.col("ended_at")).alias(
            "seconds_to_result"
        ),
    )


def peak_concurrent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent games per day and speed, to size the set of tracked games.

    A game is active from its first to its last snapshot, inclusive. Concurrency can only peak when
    a game starts or a day begins, so a running sum over those timestamps finds the peak.
    """
    games_df = (
        read_table(spark, data_dir, "live_docs")
        .filter(F.col("id").isNotNull() & F.col("speed").isNotNull())
        .groupBy("speed", "id")
        .agg(*_first_and_last_seen_aggs())
    )
    net_change = F.col("starts") - F.col("ends")
    cumulative_df = (
        Timeline.of(_count_starts_and_ends(games_df), ["speed"], ["at"])
        .scan(after=RunningSum(net_change))
        .rows
    )
    active_games = F.col("after") + F.col("ends")
    carried_over_games = F.min_by(active_games - F.col("starts"), "at")
    return cumulative_df.groupBy("speed", to_day("at").alias("day")).agg(
        (carried_over_games + F.sum("starts")).alias("games"),
        F.max(active_games).alias("peak"),
        F.min_by("at", F.struct(-active_games, "at")).alias("peak_at"),
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate on `id` and `created_at`, partitioning by game and hour.

    A typical game stays in one partition and can be partially aggregated before the next shuffle,
    while a game that never ends is spread across many tasks to avoid skew.
    """
    hour = to_slot_start("created_at", timedelta(hours=1))
    partitioned_df = snapshots.repartition("id", hour).withColumn("hour", hour)
    return top_n_per_key(
        partitioned_df, ["id", "hour", "created_at"], ["created_at"], 1
    ).drop("hour", "pos")


def _count_starts_and_ends(games_df: DataFrame) -> DataFrame:
    """Count `starts` and `ends` per speed and timestamp, including each midnight a game spans."""
    days = F.sequence(to_day("first_seen"), to_day("last_seen"))
    midnights = F.array_remove(days, to_day("first_seen")).cast("array<timestamp_ntz>")
    boundaries = F.posexplode(F.concat(F.array("first_seen", "last_seen"), midnights))
    return (
        games_df.select("speed", boundaries.alias("mark", "at"))
        .groupBy("speed", "at")
        .agg(
            F.count_if(F.col("mark") == 0).alias("starts"),
            F.count_if(F.col("mark") == 1).alias("ends"),
        )
    )


def _first_and_last_seen_aggs() -> list[Column]:
    return [
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ]

"""Game outcome statistics and their relationship to player ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import (
    select_by_side,
    expected_points,
    mean_rating,
    outcome_counts,
    has_known_ratings,
)
from boardwatch.functions.numbers import floor_to
from boardwatch.functions.times import to_day
from boardwatch.operators.picks import top_n_per_key
from boardwatch.sources.tables import read_games

GAP_WIDTH = 50
UPSETS_PER_DAY = 10


def outcome_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and white's expected score by speed and white's rating advantage."""
    gap = F.col("white_rating") - F.col("black_rating")
    return (
        read_games(spark, data_dir)
        .filter(has_known_ratings())
        .groupBy("speed", floor_to(gap, GAP_WIDTH).alias("gap_start"))
        .agg(*outcome_counts(), F.avg(expected_points(gap)).alias("expected_score"))
    )


def game_endings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by speed, status and outcome, with every subtotal, for dashboard drill-down.

    `grouped_by` distinguishes subtotal nulls from nulls in the data.
    """
    dimensions = ("speed", "status", "outcome")
    rating = F.when(has_known_ratings(), mean_rating())
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = (
        read_games(spark, data_dir)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("cnt"),
            F.count(rating).alias("rated"),
            F.sum(rating).alias("sum"),
        )
    )
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.when(grouping_label == "", "all")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        F.sum("cnt").alias("games"),
        F.try_divide(F.sum("sum"), F.sum("rated")).alias("mean_rating"),
    )
    return cube.select("grouped_by", *dimensions, "games", "mean_rating")


def biggest_upsets(
    spark: SparkSession, data_dir: str, size: int = UPSETS_PER_DAY
) -> DataFrame:
    """Return the top wins over higher-rated opponents per day and speed, ranked by rating gap."""
    winner = F.col("winner")
    upsets = (
        read_games(spark, data_dir)
        .filter(F.col("speed").isNotNull() & has_known_ratings())
        .select(
            to_day("created_at").alias("day"),
            "speed",
            "id",
            select_by_side(winner, "white", "black").alias("winner_name"),
            select_by_side(winner, "black", "white").alias("loser_name"),
            select_by_side(winner, "white_rating", "black_rating").alias(
                "winner_rating"
            ),
            select_by_side(winner, "black_rating", "white_rating").alias(
                "loser_rating"
            ),
        )
        .withColumn("gap", F.col("loser_rating") - F.col("winner_rating"))
        .filter(F.col("gap") > 0)
    )
    top_upsets = top_n_per_key(upsets, ["day", "speed"], [F.desc("gap"), "id"], size)
    return top_upsets.select("day", "speed", "pos", *upsets.columns[2:])

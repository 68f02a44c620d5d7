"""Player ratings over time. Ratings are tracked separately for each speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import expected_points, has_known_ratings
from boardwatch.operators.games import SEAT_ORDER, explode_seats
from boardwatch.operators.picks import top_n_per_key
from boardwatch.operators.timeline import Lead, Lag, RunningCount, Timeline
from boardwatch.options import RunOptions
from boardwatch.sinks.tables import publish
from boardwatch.sources.tables import read_games

LEADERBOARD_SIZE = 100

_RATING_KEY = ("player", "speed")


def rating_leaderboard(
    spark: SparkSession, data_dir: str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top players per speed by latest rating, with the change from their first rating."""
    sort_key = F.struct(*SEAT_ORDER)
    latest_rating = F.max_by("rating", sort_key)
    first_rating = F.min_by("rating", sort_key)
    players = (
        _read_player_ratings(spark, data_dir)
        .groupBy(*_RATING_KEY)
        .agg(
            latest_rating.alias("rating"),
            F.max("created_at").alias("rated_at"),
            F.count("*").alias("games"),
            (latest_rating.cast("long") - first_rating).alias("rating_change"),
        )
    )
    return top_n_per_key(players, ["speed"], [F.desc("rating"), "player"], size).select(
        "speed", "pos", "player", "rating", "rated_at", "games", "rating_change"
    )


def player_rating_history(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Publish `rating_history`, an SCD Type 2 table of player ratings and their validity periods.

    A version is valid until the next game with a different rating. The current version has a null
    `valid_to`.
    """
    rating_changed = ~F.col("rating").eqNullSafe(F.col("rating_before"))
    versioned = (
        Timeline.of(_read_player_ratings(spark, data_dir), _RATING_KEY, SEAT_ORDER)
        .scan(rating_before=Lag("rating"), next_played=Lead("created_at"))
        .scan(version=RunningCount(rating_changed))
    )
    is_superseded = F.count("next_played") == F.count("*")
    history = versioned.rows.groupBy(
        *_RATING_KEY, F.col("version").cast("int"), "rating"
    ).agg(
        F.count("*").alias("games"),
        F.min("created_at").alias("valid_from"),
        F.when(is_superseded, F.max("next_played")).alias("valid_to"),
    )
    return publish(history, f"{options.folder(spark)}/rating_history")


def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's actual points per speed with the points expected from the ratings.

    `surprise` is the z-score of the excess points; a high value flags an account that is underrated
    or worth a fair-play check. The variance assumes no draws, which errs in the player's favour.
    Only games with both ratings known are included.
    """
    expected = expected_points(F.col("rating") - F.col("opponent_rating"))
    excess = F.sum(F.col("points") - expected)
    variance = F.sum(expected * (1 - expected))
    by_player = explode_seats(
        read_games(spark, data_dir).filter(has_known_ratings())
    ).groupBy(*_RATING_KEY)
    return by_player.agg(
        F.count("*").alias("games"),
        F.sum("points").alias("points"),
        F.sum(expected).alias("expected_points"),
        F.try_divide(excess, F.sqrt(variance)).alias("surprise"),
    )


def _read_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    player_games = explode_seats(
        read_games(spark, data_dir).filter(F.col("speed").isNotNull())
    )
    return player_games.filter(F.col("rating") > 0).select(
        *_RATING_KEY, *SEAT_ORDER, "rating"
    )

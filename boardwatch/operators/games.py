"""Derive per-game and per-player records from the live and ended game indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.chess import select_by_side, outcome, points_for_side
from boardwatch.operators.picks import first_row_per_key, top_n_per_key
from boardwatch.schemas import SIDES

# Sort keys that put a player's rows from `explode_seats` in chronological order.
SEAT_ORDER = ("created_at", "doc_id", "seat")


def get_latest_games(ended_docs: DataFrame) -> DataFrame:
    """Deduplicate by game id, keeping the most recently written result, and add its `outcome`."""
    games = top_n_per_key(
        ended_docs.filter(F.col("id").isNotNull()), ["id"], [F.desc("doc_id")], 1
    )
    return games.drop("pos").withColumn("outcome", outcome())


def get_first_snapshots(live_docs: DataFrame, *fields: str) -> DataFrame:
    """Return the earliest snapshot for each game id, with `created_at` and the given fields."""
    snapshots = live_docs.filter(F.col("id").isNotNull())
    snapshots = snapshots.select("id", "created_at", "doc_id", *fields)
    return first_row_per_key(snapshots, ["id"], ["created_at", "doc_id"])


def explode_seats(games: DataFrame) -> DataFrame:
    """Explode each game into one row per non-null player, from that player's perspective.

    Adds `seat` (0 for white, 1 for black), `side`, `player`, `rating`, `opponent`,
    `opponent_rating` and `points`.
    """
    side = F.col("side")
    exploded = games.select("*", F.posexplode(F.lit(list(SIDES))).alias("seat", "side"))
    return exploded.withColumns(
        {
            "player": select_by_side(side, "white", "black"),
            "rating": select_by_side(side, "white_rating", "black_rating"),
            "opponent": select_by_side(side, "black", "white"),
            "opponent_rating": select_by_side(side, "black_rating", "white_rating"),
            "points": points_for_side(side),
        }
    ).filter(F.col("player").isNotNull())


def get_head_to_head_games(games: DataFrame) -> DataFrame:
    """Return games between two distinct non-null players, keyed by pair regardless of colour.

    Adds `player_a` and `player_b` in alphabetical order, and `result`: 'a', 'b' or 'draw'.
    """
    player_a = F.least("white", "black")
    winner = select_by_side(F.col("outcome"), "white", "black")
    return games.filter(F.col("white") != F.col("black")).withColumns(
        {
            "player_a": player_a,
            "player_b": F.greatest("white", "black"),
            "result": F.when(winner.isNull(), "draw")
            .when(winner == player_a, "a")
            .otherwise("b"),
        }
    )

"""Column expressions for game status, outcomes, openings and ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any other status, including 'created', means the game has ended.
LIVE_STATUSES = ("started",)

# Sorted alphabetically to match the models' class indices.
OUTCOMES = ("black", "draw", "white")
UNKNOWN = "unknown"

MAX_RATING = 9999

# The Elo rating advantage at which a win is ten times as likely as a loss.
ELO_SCALE = 400


def is_live(live_statuses: Sequence[str] = LIVE_STATUSES) -> Column:
    """Return whether the game is in progress; null (neither live nor ended) for a null status."""
    return F.col("status").isin(*live_statuses)


def outcome() -> Column:
    """Return `winner` if it is exactly 'white' or 'black', otherwise 'draw'."""
    return F.when(F.col("winner").isin("white", "black"), F.col("winner")).otherwise(
        "draw"
    )


def outcome_counts() -> list[Column]:
    """Return aggregates for total games, counts per `outcome` and white's mean score."""
    return [
        F.count("*").alias("games"),
        F.count_if(F.col("outcome") == "white").alias("white_wins"),
        F.count_if(F.col("outcome") == "black").alias("black_wins"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
        F.avg(points_for_side(F.lit("white"))).alias("white_score"),
    ]


def points_for_side(side: Column) -> Column:
    """Return the score for `side` from `outcome`: 1 for a win, 0.5 for a draw, otherwise 0."""
    outcome_col = F.col("outcome")
    return (
        F.when(outcome_col == side, 1.0).when(outcome_col == "draw", 0.5).otherwise(0.0)
    )


def select_by_side(side: Column, white_col: str, black_col: str) -> Column:
    """Select the column for `side`; null if `side` is neither 'white' nor 'black'."""
    return F.when(side == "white", F.col(white_col)).when(
        side == "black", F.col(black_col)
    )


def opening_family() -> Column:
    """Extract the text before the first colon of an opening name ("Family: Variation, Line")."""
    return F.substring_index("opening_name", ":", 1)


def has_known_ratings() -> Column:
    """Return whether both ratings are known. Producers encode an unknown rating as 0."""
    return (F.col("white_rating") > 0) & (F.col("black_rating") > 0)


def has_valid_ratings() -> Column:
    """Return whether both ratings are in the range that numeric models accept."""
    white_rating = F.col("white_rating")
    black_rating = F.col("black_rating")
    return white_rating.between(1, MAX_RATING) & black_rating.between(1, MAX_RATING)


def mean_rating() -> Column:
    return (F.col("white_rating").cast("long") + F.col("black_rating")) / 2


def expected_points(rating_diff: Column) -> Column:
    """Return the Elo expected score of a player rated `rating_diff` above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))


def higher_rated_side() -> Column:
    """Return the higher-rated side, or white on a tie. This is the baseline for the models."""
    return F.when(F.col("black_rating") > F.col("white_rating"), "black").otherwise(
        "white"
    )


def rating_from_text(text: Column) -> Column:
    """Parse a rating of one to four ASCII digits; null for 0 or any other text."""
    return F.when(
        text.rlike(r"\A[0-9]{1,4}\z"), F.nullif(text.try_cast("int"), F.lit(0))
    )


def prediction_label(prediction: Column, labels: Sequence[str] = OUTCOMES) -> Column:
    """Map a predicted class index to its label, falling back to 'unknown'."""
    label_cases = [
        F.when(prediction == index, label) for index, label in enumerate(labels)
    ]
    return F.coalesce(*label_cases, F.lit(UNKNOWN))

"""Player statistics: records, head-to-head results, opening repertoires and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import opening_family
from boardwatch.operators.games import (
    SEAT_ORDER,
    get_first_snapshots,
    get_head_to_head_games,
    explode_seats,
)
from boardwatch.operators.picks import top_n_per_key
from boardwatch.operators.timeline import RunningCount, RunningMax, RunningSum, Timeline
from boardwatch.schemas import SIDES
from boardwatch.session import cut_lineage
from boardwatch.sources.tables import read_games, read_table

REPERTOIRE_SIZE = 3


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results, opponents and peak rating across both colours."""
    rating = F.col("rating")
    opponent_rating = F.col("opponent_rating")
    by_player = explode_seats(read_games(spark, data_dir)).groupBy("player")
    return by_player.agg(
        F.count("*").alias("games"),
        F.count_if(F.col("side") == "white").alias("as_white"),
        F.count_if(F.col("points") == 1).alias("wins"),
        F.count_if(F.col("points") == 0.5).alias("draws"),
        F.count_if(F.col("points") == 0).alias("losses"),
        F.count_distinct("opponent").alias("opponents"),
        F.max(F.when(rating > 0, rating)).alias("peak_rating"),
        F.avg(F.when(opponent_rating > 0, opponent_rating)).alias(
            "mean_opponent_rating"
        ),
        F.max("created_at").alias("last_played"),
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of opponents, regardless of colour."""
    by_pair = get_head_to_head_games(read_games(spark, data_dir)).groupBy(
        "player_a", "player_b"
    )
    return by_pair.agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == "a").alias("a_wins"),
        F.count_if(F.col("result") == "b").alias("b_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
        F.max("created_at").alias("last_played"),
        F.max_by("result", F.struct("created_at", "doc_id")).alias("last_result"),
    )


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest win streak (the earliest if tied) and current win streak."""
    results = explode_seats(read_games(spark, data_dir)).select(
        "player", *SEAT_ORDER, (F.col("points") == 1).alias("won")
    )
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    timeline = Timeline.of(results, ["player"], SEAT_ORDER)
    with_streak_ids = timeline.scan(setbacks=RunningCount(~F.col("won")))
    won_at = F.when(F.col("won"), F.col("created_at"))
    streaks = with_streak_ids.rows.groupBy("player", "setbacks").agg(
        F.count_if("won").alias("wins"),
        F.min(won_at).alias("start"),
        F.max(won_at).alias("end"),
    )
    streak_order = F.struct("wins", -F.col("setbacks"))
    return streaks.groupBy("player").agg(
        F.max("wins").alias("longest_streak"),
        F.max_by("start", streak_order).alias("streak_start"),
        F.max_by("end", streak_order).alias("streak_end"),
        F.max_by("wins", "setbacks").alias("current_streak"),
    )


def player_repertoire(
    spark: SparkSession, data_dir: str, size: int = REPERTOIRE_SIZE
) -> DataFrame:
    """Return each player's most played opening families per colour, with their mean scores."""
    group_keys = ["player", "side"]
    family_stats = cut_lineage(
        explode_seats(
            read_games(spark, data_dir).filter(F.col("opening_name").isNotNull())
        )
        .groupBy(*group_keys, opening_family().alias("family"))
        .agg(F.count("*").alias("games"), F.avg("points").alias("score"))
    )
    totals = family_stats.groupBy(*group_keys).agg(F.sum("games").alias("total"))
    top_families = top_n_per_key(
        family_stats, group_keys, [F.desc("games"), "family"], size
    )
    return top_families.join(totals, group_keys).select(
        *group_keys,
        "pos",
        "family",
        "games",
        (F.col("games") / F.col("total")).alias("share"),
        "score",
    )


def live_game_prior_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' point-in-time records as of each live game's first snapshot.

    Snapshots are unioned with each player's results and take the running totals at that point,
    which avoids joining games to full player histories. Later results do not leak in.
    """
    is_result = F.col("scored").isNotNull()
    is_white = F.col("is_white")
    results = explode_seats(read_games(spark, data_dir)).select(
        "player", "created_at", "doc_id", F.col("points").alias("scored")
    )
    first_snapshots = (
        get_first_snapshots(read_table(spark, data_dir, "live_docs"), *SIDES)
        .unpivot(["id", "created_at"], list(SIDES), "side", "player")
        .select(
            "player", "created_at", "id", (F.col("side") == "white").alias("is_white")
        )
    )
    events = results.unionByName(first_snapshots, allowMissingColumns=True)
    # A snapshot has a null score, so it sorts before results with the same timestamp.
    order_cols = ["created_at", "scored"]
    timeline = Timeline.of(events, ["player"], [*order_cols, "doc_id", "id"]).gathered(
        order_cols
    )
    running_stats = timeline.scan(
        games=RunningCount(is_result),
        points=RunningSum("scored"),
        last_played=RunningMax(F.when(is_result, F.col("created_at"))),
    )

    def get_side_value(side: str, field: str):
        return F.max(F.when(is_white == (side == "white"), F.col(field)))

    fields = ("games", "points", "last_played")
    metric_aggs = [
        get_side_value(side, field).alias(f"{side}_{field}")
        for side in SIDES
        for field in fields
    ]
    name_aggs = [get_side_value(side, "player").alias(side) for side in SIDES]
    # Repartition first: partial aggregation would widen a game's two rows but rarely merge them.
    # Only one of the two rows needs to carry the timestamp.
    seen_at = F.when(is_white, F.col("created_at")).alias("seen_at")
    return (
        running_stats.rows.filter(~is_result)
        .select("id", seen_at, "is_white", "player", *fields)
        .repartition("id")
        .groupBy("id")
        .agg(F.max("seen_at").alias("seen_at"), *name_aggs, *metric_aggs)
    )

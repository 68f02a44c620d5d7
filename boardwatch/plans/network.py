"""Graph analytics on the network of players and their opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import select_by_side
from boardwatch.operators.games import get_head_to_head_games
from boardwatch.operators.graph import (
    bradley_terry,
    connected_components,
    breadth_first_search,
    page_rank,
)
from boardwatch.operators.joins import lookup
from boardwatch.session import cut_lineage
from boardwatch.sources.tables import read_games

NUM_ITERATIONS = 20
DAMPING = 0.85


def player_strength_fit(
    spark: SparkSession, data_dir: str, steps: int = NUM_ITERATIONS
) -> DataFrame:
    """Estimate each player's strength from results alone, adjusting for opponent strength.

    In this Bradley-Terry model, a player of strength a is expected to score a / (a + b) against
    one of strength b.
    """
    points = (
        F.count_if(F.col("result") == "a") + F.count_if(F.col("result") == "draw") / 2
    )
    pairs = (
        get_head_to_head_games(read_games(spark, data_dir))
        .groupBy(F.col("player_a").alias("src"), F.col("player_b").alias("dst"))
        .agg(F.count("*").alias("games"), points.alias("src_points"))
    )
    return bradley_terry(pairs, steps).withColumnRenamed("node", "player")


def player_win_rank(
    spark: SparkSession, data_dir: str, steps: int = NUM_ITERATIONS
) -> DataFrame:
    """Rank players by running PageRank on the loser-to-winner graph."""
    column_mapping = {"node": "player", "in_weight": "wins", "out_weight": "losses"}
    return page_rank(
        _build_defeat_edges(spark, data_dir), steps, DAMPING
    ).withColumnsRenamed(column_mapping)


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (pools) of the opponent graph.

    Ratings are comparable only within a pool. Each is named after its alphabetically first player.
    """
    # `least` and `greatest` skip nulls, so a player with a null opponent is kept as a self-loop.
    edges = (
        read_games(spark, data_dir)
        .select(
            F.least("white", "black").alias("src"),
            F.greatest("white", "black").alias("dst"),
        )
        .filter(F.col("src").isNotNull())
        .distinct()
    )
    components = cut_lineage(connected_components(edges))
    pools = components.groupBy("component").agg(
        F.min("node").alias("pool"), F.count("*").alias("pool_size")
    )
    player_pools = lookup(components, pools, ["component"])
    return player_pools.select(F.col("node").alias("player"), "pool", "pool_size")


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path of wins from each player to the player with the most wins.

    `via` is the next player on the path. It and the distance are null if no path exists.
    """
    defeat_edges = cut_lineage(_build_defeat_edges(spark, data_dir))
    win_counts = defeat_edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("wins")
    )
    top_winner = win_counts.orderBy(F.desc("wins"), "node").limit(1)
    players = defeat_edges.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    paths = players.join(breadth_first_search(top_winner, defeat_edges), "node", "left")
    return paths.withColumnRenamed("node", "player")


def _build_defeat_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build loser-to-winner edges, weighted by game count."""
    winner = F.col("winner")
    return (
        read_games(spark, data_dir)
        .select(
            select_by_side(winner, "black", "white").alias("src"),
            select_by_side(winner, "white", "black").alias("dst"),
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )

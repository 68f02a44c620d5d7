"""Opening explorer: a prefix tree of the move sequences shared by completed games."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import is_live, outcome, outcome_counts
from boardwatch.operators.joins import lookup
from boardwatch.operators.picks import last_row_per_key
from boardwatch.session import materialize_as_parquet
from boardwatch.sources.tables import read_table

MIN_GAMES = 2

_INITIAL_DEPTH = 12
_COUNT_COLUMNS = ("games", "white_wins", "black_wins", "draws")


def opening_move_tree(
    spark: SparkSession, data_dir: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the frequency and outcome counts of every move prefix shared by completed games.

    `share` is the fraction of games continuing from the parent line that played this line's last
    move. The tree has no depth limit. Each iteration doubles the depth and prunes games whose
    prefix is too rare, so their long, unique suffixes are never exploded into one row per ply.
    """
    games = materialize_as_parquet(_count_move_sequences(spark, data_dir))
    levels = []
    min_ply, max_ply = 0, _INITIAL_DEPTH
    is_expandable = F.col("continued") >= max(min_games, 1)
    while True:
        levels.append(
            materialize_as_parquet(
                _aggregate_move_prefixes(games, min_ply, max_ply).filter(
                    F.col("games") >= min_games
                )
            )
        )
        frontier = levels[-1].filter((F.col("ply") == max_ply) & is_expandable)
        if frontier.isEmpty():
            break
        longer_games = games.filter(F.array_size("moves") > max_ply).withColumn(
            "line", _move_prefix(F.lit(max_ply))
        )
        games = materialize_as_parquet(
            lookup(longer_games, frontier.select("line"), ["line"], "left_semi")
        )
        min_ply, max_ply = max_ply + 1, 2 * max_ply

    lines = reduce(DataFrame.union, levels)
    parents = lines.select(
        F.col("line").alias("parent"), F.col("continued").alias("choices")
    )
    return (
        lines.filter(F.col("ply") > 0)
        .withColumn("parent", F.expr("substring_index(line, ' ', ply - 1)"))
        .join(parents, "parent")
        .select(
            "line",
            "ply",
            F.substring_index("line", " ", -1).alias("last_move"),
            *_COUNT_COLUMNS,
            (F.col("games") / F.col("choices")).alias("share"),
        )
    )


def _count_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and outcomes per `moves` sequence, using each game's latest completed export."""
    exports = read_table(spark, data_dir, "game_exports")
    completed = exports.filter(F.col("id").isNotNull() & ~is_live())
    results = completed.select(
        "id", "exported_at", "export_id", "moves", outcome().alias("outcome")
    )
    by_moves = last_row_per_key(results, ["id"], ["exported_at", "export_id"]).groupBy(
        "moves"
    )
    moves = F.array_remove(F.split("moves", " "), "").alias("moves")
    return (
        by_moves.agg(*outcome_counts())
        .dropna(subset="moves")
        .select(moves, *_COUNT_COLUMNS)
    )


def _aggregate_move_prefixes(games: DataFrame, min_ply: int, max_ply: int) -> DataFrame:
    """Sum counts per prefix from `min_ply` to `max_ply`; `continued` counts the longer games."""
    plies = F.sequence(F.lit(min_ply), F.least(F.lit(max_ply), F.array_size("moves")))
    continued = F.when(F.array_size("moves") > F.col("ply"), F.col("games")).otherwise(
        0
    )
    return (
        games.select(F.slice("moves", 1, max_ply + 1).alias("moves"), *_COUNT_COLUMNS)
        .withColumn("ply", F.explode(plies))
        .groupBy(_move_prefix(F.col("ply")).alias("line"), "ply")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.sum(continued).alias("continued"),
        )
    )


def _move_prefix(ply: Column) -> Column:
    return F.array_join(F.slice("moves", 1, ply), " ")

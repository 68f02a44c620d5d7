"""Opening popularity and outcome statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.functions.chess import (
    mean_rating,
    opening_family,
    outcome_counts,
    has_known_ratings,
)
from boardwatch.functions.numbers import floor_to
from boardwatch.functions.times import to_week_start
from boardwatch.operators.joins import lookup
from boardwatch.operators.panels import TOP_OPENINGS
from boardwatch.operators.terms import top_terms, with_percent
from boardwatch.session import cut_lineage
from boardwatch.sources.tables import read_games

BAND_WIDTH = 200


def opening_outcomes_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes per opening, with family subtotals and a grand total."""
    level = (
        F.when(F.grouping("family") == 1, "total")
        .when(F.grouping("opening_name") == 1, "family")
        .otherwise("opening")
    )
    totals = (
        _read_games_with_opening(spark, data_dir)
        .rollup("family", "opening_name")
        .agg(*outcome_counts(), level.alias("level"))
    )
    return totals.select("level", *totals.columns[:-1])


def top_openings_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-openings pie chart data for each speed and mean rating band."""
    group_keys = ["speed", "band"]
    counts = (
        _read_games_with_opening(spark, data_dir)
        .filter(F.col("speed").isNotNull() & has_known_ratings())
        .withColumn("band", floor_to(mean_rating(), BAND_WIDTH))
        .groupBy(*group_keys, F.col("opening_name").alias("term"))
        .agg(F.count("*").alias("cnt"))
    )
    return with_percent(top_terms(counts, group_keys, TOP_OPENINGS), group_keys).select(
        *group_keys,
        "pos",
        F.col("term").alias("opening_name"),
        F.col("cnt").alias("games"),
        "pct",
    )


def opening_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opening family's weekly share and rank, including weeks it was not played."""
    weekly_counts = cut_lineage(
        _read_games_with_opening(spark, data_dir)
        .groupBy("family", to_week_start("created_at").alias("week_start"))
        .agg(F.count("*").alias("games"))
    )
    weekly_totals = weekly_counts.groupBy("week_start").agg(
        F.sum("games").alias("total"), (F.count("*") + 1).alias("unplayed_rank")
    )
    # The calendar and each family's series have one entry per week, regardless of game volume.
    calendar = weekly_totals.agg(
        F.sort_array(F.collect_list(F.struct(*weekly_totals.columns)))
    ).scalar()
    entry = F.struct("week_start", F.struct("games", "week_rank"))
    series = (
        lookup(
            weekly_counts,
            _rank_weekly_game_counts(weekly_counts),
            ["week_start", "games"],
        )
        .groupBy("family")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("series"))
        .withColumn("calendar", calendar)
        .select("*", F.posexplode("calendar").alias("week_no", "week"))
    )

    week = F.col("week")
    previous_week = F.get("calendar", F.col("week_no") - 1)
    current = F.try_element_at("series", week["week_start"])
    previous = F.try_element_at("series", previous_week["week_start"])
    return series.select(
        "family",
        "week.week_start",
        F.zeroifnull(current["games"]).alias("games"),
        (F.zeroifnull(current["games"]) / week["total"]).alias("share"),
        (F.zeroifnull(previous["games"]) / previous_week["total"]).alias(
            "previous_share"
        ),
        F.coalesce(current["week_rank"], week["unplayed_rank"])
        .cast("int")
        .alias("week_rank"),
    )


def _rank_weekly_game_counts(weekly_counts: DataFrame) -> DataFrame:
    """Return the rank of each distinct game count within its week.

    A week of n games has fewer than sqrt(2n) distinct counts, regardless of the number of families.
    """
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("games"))
    num_ranked_higher = F.sum("count").over(rank_window) - F.col("count")
    tie_counts = weekly_counts.groupBy("week_start", "games").count()
    return tie_counts.select(
        "week_start", "games", (num_ranked_higher + 1).alias("week_rank")
    )


def _read_games_with_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    games = read_games(spark, data_dir).filter(F.col("opening_name").isNotNull())
    return games.withColumn("family", opening_family())

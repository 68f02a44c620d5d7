"""Approximate aggregations using sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day
from boardwatch.operators.reshape import unpivot_ratings, unpivot_fields
from boardwatch.options import RunOptions
from boardwatch.sinks.tables import publish
from boardwatch.sources.indices import read_indices
from boardwatch.sources.tables import read_table

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

ROLLING_DAYS = (1, 7, 28)

PERCENTS = (1, 10, 25, 50, 75, 90, 99)
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000

# A term is frequent if its share of occurrences exceeds 1 / INVERSE_MIN_SUPPORT. The sketch tracks
# enough terms to overcount by less than 1/2000 of the total, so it misses no frequent terms and
# reports no rare ones.
INVERSE_MIN_SUPPORT = 500
_MAX_TRACKED_TERMS = 10_000
_MAX_REPORTED_TERMS = 2 * INVERSE_MIN_SUPPORT
_MERGE_BUCKETS = 64


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct game and player counts in the live documents, per day and speed."""
    documents_df = read_table(spark, data_dir, "live_docs")
    return documents_df.groupBy(to_day("created_at").alias("day"), "speed").agg(
        F.count("*").alias("documents"),
        F.hll_sketch_estimate(_distinct_sketch("id")).alias("games"),
        F.hll_sketch_estimate(_players_sketch()).alias("players"),
    )


def approx_rolling_players(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Estimate active players over rolling 1, 7 and 28-day windows from stored daily sketches.

    The sketches are written to `daily_players`; `estimate_rolling_players` can reuse them for other
    window sizes.
    """
    by_day = read_table(spark, data_dir, "ended_docs").groupBy(
        to_day("created_at").alias("day")
    )
    sketches_df = by_day.agg(_players_sketch().alias("sketch"))
    return estimate_rolling_players(
        publish(sketches_df, f"{options.folder(spark)}/daily_players")
    )


def estimate_rolling_players(
    sketches_df: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct players over trailing windows ending on each `day` that has a `sketch`."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    estimate_cols = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(f"players_{days}d")
        for days in window_days
    ]
    return (
        sketches_df.withColumn("age", day_offset)
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(F.min("age").alias("youngest"), *estimate_cols)
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating percentiles per speed and colour over both indices."""
    probabilities = [percent / 100 for percent in PERCENTS]
    quantiles_df = (
        unpivot_ratings(read_indices(spark, data_dir), "speed")
        .filter(F.col("rating") > 0)
        .groupBy("speed", "side")
        .agg(
            F.count("*").alias("ratings"),
            F.percentile_approx("rating", probabilities, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentiles = F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "values"))
    exploded_df = quantiles_df.select("*", percentiles.alias("percent", "rating"))
    return exploded_df.select("speed", "side", "percent", "ratings", "rating")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent players, games and openings in the indices in a single pass."""
    source_cols = {
        "white": "white",
        "black": "black",
        "game": "id",
        "opening": "opening_name",
    }
    field_name = F.when(F.col("source").isin("white", "black"), "player").otherwise(
        F.col("source")
    )
    # Merge the per-task sketches in two stages, so that no single task has to merge them all.
    partial_sketches_df = (
        unpivot_fields(read_indices(spark, data_dir), source_cols, "source", "term")
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(field_name.alias("field_name"), "lane")
        .agg(
            F.count("*").alias("cnt"),
            F.expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS})").alias(
                "sketch"
            ),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})"
    return (
        partial_sketches_df.groupBy("field_name")
        .agg(F.sum("cnt").alias("total"), F.expr(merge_expr).alias("sketch"))
        .select(
            "*",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_REPORTED_TERMS})")),
        )
        .filter(F.col("count") * INVERSE_MIN_SUPPORT > F.col("total"))
        .withColumnsRenamed({"item": "term", "count": "estimate"})
        .select("field_name", "term", "estimate", "total")
    )


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first, since the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_PRECISION
    )


def _players_sketch() -> Column:
    return F.hll_union(_distinct_sketch("white"), _distinct_sketch("black"))

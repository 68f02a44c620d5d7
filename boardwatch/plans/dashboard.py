"""Dashboard jobs that aggregate across all indices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import instant
from boardwatch.operators.panels import build_dashboard
from boardwatch.operators.picks import last_row_per_key
from boardwatch.operators.terms import top_terms, with_other_bucket, with_percent
from boardwatch.options import RunOptions
from boardwatch.schemas import RATINGS, SIDES
from boardwatch.session import cut_lineage
from boardwatch.sinks.tables import publish
from boardwatch.sources.indices import read_indices

TOP_PLAYERS = 15


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    pattern: str = "*",
    last_minutes: int = 0,
) -> DataFrame:
    """Compute the four panels over all documents and overwrite the `dashboard` table.

    Every document is counted, including each live snapshot and each duplicate result. A positive
    `last_minutes` limits the panels to a lookback window ending at the latest document.
    """
    documents_df = read_indices(spark, data_dir, pattern)
    if last_minutes > 0:
        latest_ts = instant(documents_df.agg(F.max("created_at")).first()[0])
        documents_df = documents_df.filter(
            F.col("created_at") >= latest_ts - timedelta(minutes=last_minutes)
        )
    return publish(
        build_dashboard(documents_df), f"{options.folder(spark)}/dashboard", "panel"
    )


def dashboard_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four panels with each game counted once, to avoid overweighting long games.

    Uses each game's latest result, falling back to its latest snapshot if it has no result yet.
    """
    has_ended = F.col("index_name").startswith("ended_docs").alias("has_ended")
    documents_df = (
        read_indices(spark, data_dir)
        .filter(F.col("id").isNotNull())
        .select("id", has_ended, "doc_id", *RATINGS, "opening_name", "winner")
    )
    return build_dashboard(
        last_row_per_key(documents_df, ["id"], ["has_ended", "doc_id"])
    )


def top_players_with_other(
    spark: SparkSession, data_dir: str, size: int = TOP_PLAYERS
) -> DataFrame:
    """Rank the top players per speed by document count, with an "Other" bucket for the rest."""
    counts_df = cut_lineage(
        read_indices(spark, data_dir)
        .unpivot("speed", list(SIDES), "side", "term")
        .filter(F.col("speed").isNotNull() & F.col("term").isNotNull())
        .groupBy("speed", "term")
        .agg(F.count("*").alias("cnt"))
    )
    buckets_df = with_other_bucket(
        top_terms(counts_df, ["speed"], size), counts_df, ["speed"]
    )
    return with_percent(buckets_df, ["speed"]).select(
        "speed",
        "pos",
        F.col("term").alias("player"),
        "is_other",
        F.col("cnt").alias("appearances"),
        "pct",
    )

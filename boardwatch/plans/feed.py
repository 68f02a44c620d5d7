"""Volume, data quality and reliability reports for the live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import seconds_between, to_slot_start
from boardwatch.operators.feed import (
    HTTP_RATE_LIMITED,
    validate_feed_lines,
    is_http_ok,
    extract_game_observations,
)
from boardwatch.operators.picks import first_row_per_key
from boardwatch.operators.timeline import Lag, Timeline
from boardwatch.options import RunOptions
from boardwatch.sinks.tables import publish
from boardwatch.sources.tables import read_for_parsing, read_table

_POLLER_KEY = ("run_id", "channel")
_POLL_ORDER = ("polled_at", "poll_id")


def feed_line_quarantine(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Write invalid feed lines and their failure reasons to the `quarantine` table.

    The reasons are 'http_error', 'not_object' and 'bad_field'. For 'bad_field', `field_name` is the
    first required field that is missing or has the wrong JSON type.
    """
    lines_df = validate_feed_lines(read_for_parsing(spark, data_dir, "feed_polls"))
    invalid_df = lines_df.filter(F.col("reason").isNotNull())
    return publish(
        invalid_df.select("poll_id", "line_no", "reason", "field_name", "line"),
        f"{options.folder(spark)}/quarantine",
    )


def channel_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines, distinct games and distinct polls by channel, game speed and status."""
    observations_df = extract_game_observations(
        read_for_parsing(spark, data_dir, "feed_polls"), "speed", "status"
    )
    return observations_df.groupBy("channel", "speed", "status").agg(
        F.count("*").alias("sightings"),
        F.count_distinct("id").alias("games"),
        F.count_distinct("poll_id").alias("polls"),
    )


def new_ids_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new games and games removed from the feed for each successful poll.

    Games are tracked separately per collector run and channel. A game that leaves the feed and
    reappears is not counted as new again.
    """
    polls_df = read_for_parsing(spark, data_dir, "feed_polls")
    poll_cols = [*_POLLER_KEY, *_POLL_ORDER]
    successful_polls_df = (
        read_table(spark, data_dir, "feed_polls")
        .filter(is_http_ok())
        .select(*poll_cols)
    )
    # The union retains empty polls. Each ID set is bounded by the size of one response body.
    id_sets_df = (
        extract_game_observations(polls_df)
        .unionByName(successful_polls_df, allowMissingColumns=True)
        .groupBy(*poll_cols)
        .agg(F.collect_set("id").alias("seen"))
    )
    timeline = Timeline.of(id_sets_df, _POLLER_KEY, _POLL_ORDER)

    exploded_df = timeline.rows.select(*poll_cols, F.explode("seen").alias("id"))
    new_id_counts_df = (
        first_row_per_key(exploded_df, [*_POLLER_KEY, "id"], _POLL_ORDER)
        .groupBy("poll_id")
        .count()
    )
    removed_count = F.array_size(F.array_except("before", "seen"))
    id_counts_df = timeline.scan(before=Lag("seen")).rows.select(
        "poll_id",
        *_POLLER_KEY,
        F.size("seen").alias("ids"),
        removed_count.alias("gone"),
    )
    return id_counts_df.join(new_id_counts_df, "poll_id", "left").select(
        "poll_id",
        *_POLLER_KEY,
        F.col("ids").cast("long"),
        F.zeroifnull("count").alias("new_ids"),
        F.zeroifnull("gone").cast("long").alias("gone_ids"),
    )


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate-limited, failed and empty polls, and the longest gap, per hour and channel.

    A gap is the time between consecutive successful polls in one run, attributed to the later poll.
    """
    is_blank = F.col("body").isNull() | ~F.col("body").rlike(r"[^ \t\r\n]")
    polls_df = read_table(spark, data_dir, "feed_polls")
    successful_polls_df = (
        polls_df.filter(is_http_ok()).withColumn("blank", is_blank).drop("body")
    )
    lagged_df = (
        Timeline.of(successful_polls_df, _POLLER_KEY, _POLL_ORDER)
        .scan(before=Lag("polled_at"))
        .rows
    )
    all_polls_df = lagged_df.unionByName(
        polls_df.filter(~is_http_ok()).drop("body"), allowMissingColumns=True
    )

    is_rate_limited = F.col("http_status") == HTTP_RATE_LIMITED
    hour = to_slot_start("polled_at", timedelta(hours=1)).alias("hour_start")
    return all_polls_df.groupBy("channel", hour).agg(
        F.count("*").alias("polls"),
        F.count_if(is_http_ok()).alias("ok_polls"),
        F.count_if(is_rate_limited).alias("rate_limited"),
        F.count_if(~is_http_ok() & ~is_rate_limited).alias("failed"),
        F.count_if("blank").alias("empty_polls"),
        F.max(seconds_between(F.col("before"), F.col("polled_at"))).alias(
            "max_gap_seconds"
        ),
    )

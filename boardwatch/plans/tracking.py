"""The collector's game lifecycle: a game is tracked when observed, until exported as ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import is_live
from boardwatch.functions.times import to_day, seconds_between
from boardwatch.operators.feed import extract_game_observations
from boardwatch.operators.joins import lookup
from boardwatch.operators.picks import top_n_per_key
from boardwatch.operators.timeline import Lag, RunningCount, RunningMax, Timeline
from boardwatch.operators.wire import flatten_games
from boardwatch.schemas import RESULT_FIELDS
from boardwatch.sources.tables import read_for_parsing, read_table

# Maximum number of ids that the game server accepts in one export request.
IDS_PER_REQUEST = 300


def tracked_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each channel's tracked games: those with no ended export since they were last seen."""
    observed = (
        extract_game_observations(read_for_parsing(spark, data_dir, "feed_polls"))
        .groupBy("channel", "id")
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.count_distinct("poll_id").alias("polls"),
        )
    )
    ended = (
        _read_ended_exports(spark, data_dir)
        .groupBy("id")
        .agg(F.max("exported_at").alias("at"))
    )
    is_tracked = F.col("at").isNull() | (F.col("at") < F.col("last_seen"))
    return (
        observed.join(ended, "id", "left").filter(is_tracked).select(*observed.columns)
    )


def export_request_batches(
    spark: SparkSession, data_dir: str, ids_per_request: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch each channel's tracked ids, oldest first, into comma-separated export requests."""
    pending = tracked_games(spark, data_dir).select("channel", "first_seen", "id")
    ranked = (
        Timeline.of(pending, ["channel"], ["first_seen", "id"])
        .scan(place=RunningCount())
        .rows
    )
    request_no = (
        F.ceil(F.col("place") / ids_per_request).cast("int").alias("request_no")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "id")))["id"]
    return ranked.groupBy("channel", request_no).agg(
        F.count("*").cast("int").alias("id_count"),
        F.array_join(ordered_ids, ",").alias("body"),
    )


def export_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export, flattened, for each game that is still tracked.

    This shows why a game is still tracked: it is in progress, or it has ended and reappeared
    in the feed. A tracked game without a row here has never been exported.
    """
    tracked_ids = tracked_games(spark, data_dir).select("id").distinct()
    exports = flatten_games(read_table(spark, data_dir, "game_exports"))
    states = exports.select("id", "export_id", "exported_at", *RESULT_FIELDS)
    latest_first = [F.desc("exported_at"), F.desc("export_id")]
    tracked_states = lookup(states, tracked_ids, ["id"], "left_semi")
    return top_n_per_key(tracked_states, ["id"], latest_first, 1).drop("pos")


def ended_emissions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the output of a collector that evicts a game's state after emitting its result.

    An ended game that remains in the feed is tracked again and re-emitted. With a game's
    observations and ended exports in time order, an export is emitted if and only if it directly
    follows an observation.
    """
    observations = extract_game_observations(
        read_for_parsing(spark, data_dir, "feed_polls")
    )
    exports = _read_ended_exports(spark, data_dir).select(
        "id", F.col("exported_at").alias("at"), "export_id", "status", "winner"
    )
    events = exports.unionByName(
        observations.select("id", F.col("polled_at").alias("at")),
        allowMissingColumns=True,
    ).distinct()

    # Observations have a null export_id, so they also sort first when timestamps tie.
    is_observation = F.col("export_id").isNull()
    was_tracked = F.col("follows_sighting").eqNullSafe(True)
    is_emitted = ~is_observation & was_tracked
    replayed = (
        Timeline.of(events, ["id"], ["at", "export_id"])
        .scan(follows_sighting=Lag(is_observation))
        .scan(
            emission_no=RunningCount(is_emitted),
            tracked_since=RunningMax(
                F.when(is_observation & ~was_tracked, F.col("at"))
            ),
        )
    )
    return replayed.rows.filter(is_emitted).select(
        "id",
        F.col("emission_no").cast("int"),
        "export_id",
        F.col("at").alias("exported_at"),
        "tracked_since",
        "status",
        "winner",
    )


def collector_result_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure result coverage and lag for live games, per channel and day.

    A game is assigned to the day it was last observed in progress. Lag is the time from that
    observation to its first ended export. A negative lag means the feed was stale, and the game is
    counted in `shown_after_end`.
    """
    live = extract_game_observations(
        read_for_parsing(spark, data_dir, "feed_polls"), "status"
    ).filter(is_live())
    games = live.groupBy("channel", "id").agg(F.max("polled_at").alias("last_live"))
    results = (
        _read_ended_exports(spark, data_dir)
        .groupBy("id")
        .agg(F.min("exported_at").alias("at"))
    )
    lag = seconds_between(F.col("last_live"), F.col("at"))
    by_day = games.join(results, "id", "left").groupBy(
        "channel", to_day("last_live").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("games"),
        F.count("at").alias("with_result"),
        F.count_if(lag < 0).alias("shown_after_end"),
        F.avg(F.when(lag >= 0, lag)).alias("mean_lag_seconds"),
        F.max(F.when(lag >= 0, lag)).alias("max_lag_seconds"),
    )


def overturned_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games whose latest ended export differs from the first in status or winner.

    The collector emits each game once, so the index lacks the correction until the game is resent.
    """
    sort_key = F.struct("exported_at", "export_id")
    result = F.struct("status", "winner")
    games = (
        _read_ended_exports(spark, data_dir)
        .groupBy("id")
        .agg(
            F.min_by(result, sort_key).alias("first"),
            F.max_by(result, sort_key).alias("last"),
            F.min("exported_at").alias("first_exported"),
            F.max("exported_at").alias("last_exported"),
        )
    )
    result_cols = [
        F.col(version)[field].alias(f"{version}_{field}")
        for version in ("first", "last")
        for field in ("status", "winner")
    ]
    changed = games.filter(F.col("first") != F.col("last"))
    return changed.select("id", *result_cols, "first_exported", "last_exported")


def _read_ended_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_exports").filter(
        F.col("id").isNotNull() & ~is_live()
    )

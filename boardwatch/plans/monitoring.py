"""Quality metrics for stored live predictions and drift metrics for their input features."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.functions.chess import (
    MAX_RATING,
    OUTCOMES,
    UNKNOWN,
    select_by_side,
    higher_rated_side,
    prediction_label,
    rating_from_text,
)
from boardwatch.functions.times import to_day, to_week_start
from boardwatch.operators.games import get_first_snapshots
from boardwatch.operators.literals import literal_table
from boardwatch.operators.reshape import unpivot_ratings
from boardwatch.operators.timeline import Lag, Timeline
from boardwatch.schemas import LONG, RATINGS, STRING, make_schema
from boardwatch.session import cut_lineage
from boardwatch.sources.tables import read_games, read_table

DRIFT_BIN_WIDTH = 100
_DRIFT_BINS = MAX_RATING // DRIFT_BIN_WIDTH + 1
# Additive smoothing for every bin, so that an empty bin does not make the PSI infinite.
_SMOOTHING = 0.5


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored numeric predictions into labels and add the predicted winner's name."""
    label = prediction_label(F.col("prediction"))
    return read_table(spark, data_dir, "live_docs").select(
        "doc_id",
        "id",
        "prediction",
        label.alias("predicted_label"),
        select_by_side(label, "white", "black").alias("favourite"),
    )


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full confusion matrix of each game's first live prediction against its outcome.

    On the diagonal, `share_of_outcome` is recall and `share_of_predicted` is precision.
    """
    first_snapshots = get_first_snapshots(
        read_table(spark, data_dir, "live_docs"), "prediction"
    )
    evaluated = first_snapshots.join(read_games(spark, data_dir), "id").select(
        "outcome",
        prediction_label(F.col("prediction")).alias("predicted_label"),
        F.lit(1).alias("games"),
    )
    zero_counts = literal_table(
        spark,
        product(OUTCOMES, (*OUTCOMES, UNKNOWN), [0]),
        make_schema(outcome=STRING, predicted_label=STRING, games=LONG),
    )

    def share_within(label_col: str):
        return F.try_divide("games", F.sum("games").over(Window.partitionBy(label_col)))

    return (
        evaluated.unionByName(zero_counts)
        .groupBy("outcome", "predicted_label")
        .agg(F.sum("games").alias("games"))
        .withColumn("share_of_outcome", share_within("outcome"))
        .withColumn("share_of_predicted", share_within("predicted_label"))
    )


def prediction_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction accuracy per day and speed against a higher-rated-player baseline.

    A prediction is evaluated only once its game has an outcome.
    """
    # Aggregate before the join, so a game that stays live for weeks adds only a few rows per day.
    prediction_counts = (
        read_table(spark, data_dir, "live_docs")
        .groupBy(
            "id",
            to_day("created_at").alias("day"),
            "speed",
            prediction_label(F.col("prediction")).alias("predicted"),
            higher_rated_side().alias("backed"),
        )
        .count()
    )
    outcomes = read_games(spark, data_dir).select("id", "outcome")

    def count_outcome_matches(label_col: str):
        return F.sum(
            F.when(F.col(label_col) == F.col("outcome"), F.col("count")).otherwise(0)
        )

    evaluated_count = count_outcome_matches("outcome")
    return (
        prediction_counts.join(outcomes, "id", "left")
        .groupBy("day", "speed")
        .agg(
            F.sum("count").alias("predictions"),
            evaluated_count.alias("judged"),
            count_outcome_matches("predicted").alias("correct"),
            F.try_divide(count_outcome_matches("predicted"), evaluated_count).alias(
                "accuracy"
            ),
            F.try_divide(count_outcome_matches("backed"), evaluated_count).alias(
                "baseline_accuracy"
            ),
        )
    )


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day how often a game's predicted winner changes between consecutive snapshots.

    Ratings are the only model features, so an `unexplained` flip (both ratings unchanged) means
    that the model was replaced or that two models are scoring concurrently.
    """
    snapshots = read_table(spark, data_dir, "live_docs").filter(F.col("id").isNotNull())
    predictions = snapshots.select(
        "id",
        "created_at",
        "doc_id",
        prediction_label(F.col("prediction")).alias("label"),
        F.struct(*RATINGS).alias("ratings"),
    )
    lagged = Timeline.of(
        predictions, ["id"], ["created_at", "doc_id"], stored=True
    ).scan(label_before=Lag("label"), ratings_before=Lag("ratings"))
    is_flip = F.col("label") != F.col("label_before")
    return lagged.rows.groupBy(to_day("created_at").alias("day")).agg(
        F.count("label_before").alias("compared"),
        F.count_if(is_flip).alias("flips"),
        F.count_if(is_flip & (F.col("ratings") == F.col("ratings_before"))).alias(
            "unexplained"
        ),
    )


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of live ratings from the training distribution.

    `psi` is the population stability index over 100-point bins. `unseen_share` is the share of
    live ratings missing from a model's vocabulary of training rating strings.
    """
    parsed_rating = rating_from_text(F.col("rating"))
    # At most one row per side and rating up to MAX_RATING, so safe to broadcast.
    training_counts = cut_lineage(
        unpivot_ratings(read_table(spark, data_dir, "training_games"))
        .groupBy("side", "rating")
        .count()
        .filter(parsed_rating.isNotNull())
        .groupBy("side", parsed_rating.alias("rating"))
        .agg(
            F.sum("count").alias("count"),
            F.bool_or(parsed_rating.cast("string") == F.col("rating")).alias("seen"),
        )
    )
    live_counts = (
        unpivot_ratings(read_table(spark, data_dir, "live_docs"), "created_at")
        .filter(F.col("rating").between(1, MAX_RATING))
        .groupBy("side", to_week_start("created_at").alias("week_start"), "rating")
        .count()
        .join(F.broadcast(training_counts.drop("count")), ["side", "rating"], "left")
    )
    weekly_histograms = _build_rating_histograms(live_counts, "side", "week_start")
    baseline = _build_rating_histograms(training_counts, "side").select(
        "side",
        F.col("bins").alias("trained_bins"),
        F.col("ratings").alias("trained_ratings"),
    )

    def add_psi_term(psi, bin_index):
        p = _smoothed_share("bins", "ratings", bin_index)
        q = _smoothed_share("trained_bins", "trained_ratings", bin_index)
        return psi + (p - q) * F.log(p / q)

    all_bins = F.sequence(F.lit(0), F.lit(_DRIFT_BINS - 1).cast("long"))
    return weekly_histograms.join(F.broadcast(baseline), "side", "left").select(
        "side",
        "week_start",
        "ratings",
        F.aggregate(all_bins, F.lit(0.0), add_psi_term).alias("psi"),
        (F.col("unseen") / F.col("ratings")).alias("unseen_share"),
    )


def _build_rating_histograms(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the total count (`ratings`), `unseen` count and bin-to-count map (`bins`) per key."""
    unseen_count = F.when(F.col("seen"), 0).otherwise(F.col("count"))
    return (
        counts.groupBy(*keys, F.floor(F.col("rating") / DRIFT_BIN_WIDTH).alias("bin"))
        .agg(F.sum("count").alias("in_bin"), F.sum(unseen_count).alias("unseen"))
        .groupBy(*keys)
        .agg(
            F.sum("in_bin").alias("ratings"),
            F.sum("unseen").alias("unseen"),
            F.map_from_entries(F.collect_list(F.struct("bin", "in_bin"))).alias("bins"),
        )
    )


def _smoothed_share(bins_col: str, total_col: str, bin_index):
    bin_count = F.zeroifnull(F.try_element_at(bins_col, bin_index))
    return (bin_count + _SMOOTHING) / (
        F.zeroifnull(total_col) + _SMOOTHING * _DRIFT_BINS
    )

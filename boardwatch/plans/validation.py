"""Model validation jobs: hyperparameter tuning, backtesting and probability calibration checks."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import OUTCOMES, has_valid_ratings
from boardwatch.functions.numbers import floor_to
from boardwatch.functions.times import to_week_start
from boardwatch.models.examples import (
    SEED,
    clean_examples,
    merge_example_counts,
    aggregate_examples,
)
from boardwatch.models.linear import (
    PROBABILITY_SETTINGS,
    Encoding,
    TrainingSettings,
    TrainingSet,
    WinnerModel,
    with_models,
)
from boardwatch.operators.literals import literal_table
from boardwatch.operators.reshape import unpivot_fields
from boardwatch.options import RunOptions
from boardwatch.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, make_schema
from boardwatch.session import cut_lineage, map_concurrently
from boardwatch.sinks.tables import VersionedStore
from boardwatch.sources.tables import read_games
from boardwatch.sources.training import read_training

FOLDS = 3
ENCODINGS = ("numeric", "indexed")
PENALTY_PERCENTS = (0, 1, 10, 30)

# Width of each probability bin, in percentage points.
CALIBRATION_BAND = 5

_TUNING_SCHEMA = make_schema(
    encoding=STRING,
    penalty_pct=INT,
    training_rows=LONG,
    accuracy=DOUBLE,
    is_best=BOOLEAN,
)


def winner_model_tuning(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
) -> DataFrame:
    """Cross-validate the winner classifier over a grid of penalties and rating encodings.

    The best configuration is refitted on all examples and saved as `model`. Accuracy ties are
    broken by preferring the higher penalty, then the indexed encoding.
    """
    examples = clean_examples(read_training(spark, data_dir, training_csv))
    example_counts = cut_lineage(
        aggregate_examples(
            examples.withColumn("fold", F.floor(F.rand(SEED) * FOLDS)), "fold"
        )
    )

    trials = list(product(ENCODINGS, range(FOLDS)))
    scores = dict(
        zip(
            trials,
            map_concurrently(
                spark, lambda t: _evaluate_fold(example_counts, *t), trials
            ),
        )
    )
    accuracies = {}
    for encoding, percent in product(ENCODINGS, PENALTY_PERCENTS):
        fold_scores = [scores[encoding, fold][percent] for fold in range(FOLDS)]
        valid_scores = [score for score in fold_scores if score is not None]
        accuracies[encoding, percent] = fmean(valid_scores) if valid_scores else None

    best_params = max(
        accuracies, key=lambda p: (accuracies[p] or 0, p[1], p[0] == "indexed")
    )
    model = WinnerModel.fit(
        merge_example_counts(example_counts), _build_settings(*best_params)
    )
    save_model = partial(
        model.save, spark, cross_validated_accuracy=accuracies[best_params]
    )
    VersionedStore(spark, f"{options.folder(spark)}/model").add(save_model)

    game_count = example_counts.agg(F.zeroifnull(F.sum("games"))).first()[0]
    rows = [
        (*params, game_count, score, params == best_params)
        for params, score in accuracies.items()
    ]
    return literal_table(spark, rows, _TUNING_SCHEMA)


def winner_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining: score each week with a model trained on all preceding weeks."""
    games = read_games(spark, data_dir).filter(has_valid_ratings())
    week = to_week_start("created_at").alias("week_start")
    example_counts = cut_lineage(
        aggregate_examples(games.withColumnRenamed("outcome", "label"), week)
    )
    # Collects only one count per calendar week to the driver.
    weekly_counts = dict(
        example_counts.groupBy("week_start").agg(F.sum("games")).collect()
    )
    test_weeks = sorted(weekly_counts)[1:]

    def fit_on_prior_weeks(start: date) -> WinnerModel:
        train_counts = merge_example_counts(
            example_counts.filter(F.col("week_start") < start)
        )
        return WinnerModel.fit(train_counts, PROBABILITY_SETTINGS)

    models = dict(
        zip(test_weeks, map_concurrently(spark, fit_on_prior_weeks, test_weeks))
    )
    counts_with_models, forecast = with_models(example_counts, "week_start", models)
    metrics = counts_with_models.groupBy("week_start").agg(
        F.sum("games").alias("test_games"),
        forecast.log_loss().alias("log_loss"),
        forecast.accuracy().alias("accuracy"),
    )
    size_rows = [
        (start, sum(n for w, n in weekly_counts.items() if w < start))
        for start in test_weeks
    ]
    train_sizes = literal_table(
        spark, size_rows, make_schema(week_start=DATE, train_games=LONG)
    )
    return train_sizes.join(metrics, "week_start")


def winner_calibration(
    spark: SparkSession, data_dir: str, training_csv: str | None = None
) -> DataFrame:
    """Compare predicted probabilities with observed outcome frequencies on the ended games.

    Uses the same model as `winner_probabilities`. For each outcome, games are binned by predicted
    probability. If the model is well calibrated, `observed_share` is close to `mean_probability`.
    """
    example_counts = aggregate_examples(
        clean_examples(read_training(spark, data_dir, training_csv))
    )
    forecast = WinnerModel.fit(example_counts, PROBABILITY_SETTINGS).forecast()
    games = read_games(spark, data_dir).filter(has_valid_ratings())
    scored = games.select(F.col("outcome").alias("happened"), *forecast.probabilities())
    probability_cols = {outcome: f"p_{outcome}" for outcome in OUTCOMES}
    bin_start = F.least(
        floor_to(F.col("chance") * 100, CALIBRATION_BAND), F.lit(100 - CALIBRATION_BAND)
    )
    return (
        unpivot_fields(scored, probability_cols, "outcome", "chance", "happened")
        .groupBy("outcome", bin_start.cast("int").alias("from_percent"))
        .agg(
            F.count("*").alias("games"),
            F.avg("chance").alias("mean_probability"),
            F.avg((F.col("happened") == F.col("outcome")).cast("int")).alias(
                "observed_share"
            ),
        )
    )


def _build_settings(encoding: Encoding, penalty_percent: int) -> TrainingSettings:
    return TrainingSettings(encoding, penalty=penalty_percent / 100)


def _evaluate_fold(
    example_counts: DataFrame, encoding: Encoding, fold: int
) -> dict[int, float | None]:
    """Train on the other folds and return accuracy on `fold` per penalty (None if it is empty)."""
    training_set = TrainingSet(
        merge_example_counts(example_counts.filter(F.col("fold") != fold)), encoding
    )
    models = [
        training_set.fit(_build_settings(encoding, percent))
        for percent in PENALTY_PERCENTS
    ]
    held_out = models[0].encode(example_counts.filter(F.col("fold") == fold))
    accuracies = held_out.agg(
        *[model.forecast().accuracy() for model in models]
    ).first()
    return dict(zip(PENALTY_PERCENTS, accuracies))

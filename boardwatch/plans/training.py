"""Jobs that train a model, save it as the next version of `model`, and score data with it."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import higher_rated_side, has_valid_ratings
from boardwatch.models.examples import (
    clean_examples,
    has_valid_label,
    aggregate_examples,
    with_label,
)
from boardwatch.models.forest import WinnerForest
from boardwatch.models.holdout import split_examples, train_with_holdout
from boardwatch.models.linear import PROBABILITY_SETTINGS, TrainingSettings, WinnerModel
from boardwatch.operators.games import get_first_snapshots
from boardwatch.options import RunOptions
from boardwatch.schemas import RATINGS
from boardwatch.session import cut_lineage, run_concurrently
from boardwatch.sinks.tables import VersionedStore, publish
from boardwatch.sources.tables import read_games, read_table
from boardwatch.sources.training import read_training

log = logging.getLogger(__name__)


def winner_model_train(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
    penalty: float = TrainingSettings.penalty,
) -> DataFrame:
    """Train and evaluate the winner classifier on a random 80/20 train/test split.

    Returns every example with its split and prediction. Games with an invalid label are written
    to `rejected`. At the default regularisation penalty the model may predict only one class;
    use `winner_model_tuning` to compare other settings.
    """
    output_dir = options.folder(spark)
    games = read_training(spark, data_dir, training_csv)
    examples, _ = run_concurrently(
        spark,
        lambda: cut_lineage(split_examples(games)),
        lambda: publish(
            with_label(games).filter(~has_valid_label()), f"{output_dir}/rejected"
        ),
    )
    model_store = VersionedStore(spark, f"{output_dir}/model")
    accuracy = train_with_holdout(
        examples, model_store, TrainingSettings(penalty=penalty)
    )
    scored = WinnerModel.load(spark, model_store.latest()).predict(examples)
    return scored.select(
        "id",
        *RATINGS,
        "label",
        "split",
        "prediction",
        "predicted_label",
        F.lit(accuracy).cast("double").alias("test_accuracy"),
    )


def winner_probabilities(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
) -> DataFrame:
    """Predict outcome probabilities for each live game from the ratings in its first snapshot.

    The probabilities are null if either rating is missing or invalid.
    """
    example_counts = aggregate_examples(
        clean_examples(read_training(spark, data_dir, training_csv))
    )
    model = WinnerModel.fit(example_counts, PROBABILITY_SETTINGS)
    VersionedStore(spark, f"{options.folder(spark)}/model").add(
        partial(model.save, spark)
    )
    games = get_first_snapshots(read_table(spark, data_dir, "live_docs"), *RATINGS)
    return games.select("id", *RATINGS, *model.forecast().probabilities())


def winner_tree_model(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
) -> DataFrame:
    """Train a random forest as a challenger to the linear model, and evaluate it on ended games.

    Logs the model's accuracy and that of a baseline that predicts the higher-rated side, and saves
    both metrics with the model.
    """
    examples = clean_examples(read_training(spark, data_dir, training_csv))
    model = WinnerForest.fit(aggregate_examples(examples, "speed"))
    games = read_games(spark, data_dir).filter(has_valid_ratings())
    scored = cut_lineage(
        model.predict(games.select("id", "speed", *RATINGS, "outcome"))
    )

    predictions = {
        "accuracy": F.col("predicted_label"),
        "baseline_accuracy": higher_rated_side(),
    }
    metric_exprs = [
        F.avg((p == F.col("outcome")).cast("int")).alias(name)
        for name, p in predictions.items()
    ]
    metrics = scored.agg(*metric_exprs).first().asDict()
    log.info(
        "Forest: %(accuracy)s right; higher rating: %(baseline_accuracy)s right",
        metrics,
    )
    VersionedStore(spark, f"{options.folder(spark)}/model").add(
        partial(model.save, spark, **metrics)
    )
    return scored


def live_index_rescore(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
) -> DataFrame:
    """Train and save an unregularised model, then rescore the live index into `rescored_docs`."""
    output_dir = options.folder(spark)
    example_counts = aggregate_examples(
        clean_examples(read_training(spark, data_dir, training_csv))
    )
    model = WinnerModel.fit(example_counts, TrainingSettings(penalty=0.0))
    model_path = VersionedStore(spark, f"{output_dir}/model").add(
        partial(model.save, spark)
    )
    documents = read_table(spark, data_dir, "live_docs").select(
        "doc_id", *RATINGS, F.col("prediction").alias("old_prediction")
    )
    return publish(
        WinnerModel.load(spark, model_path).predict(documents),
        f"{output_dir}/rescored_docs",
    )

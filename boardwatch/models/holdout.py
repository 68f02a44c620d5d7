"""Train a winner model and evaluate it on a holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.models.examples import (
    has_valid_label,
    split_at_random,
    aggregate_examples,
    with_label,
)
from boardwatch.models.linear import TrainingSettings, TrainingSet
from boardwatch.schemas import RATINGS
from boardwatch.session import cut_lineage
from boardwatch.sinks.tables import VersionedStore

log = logging.getLogger(__name__)


def split_examples(games: DataFrame) -> DataFrame:
    """Randomly assign each game with a valid label to a `split`. The `id` column is optional."""
    game_id = (
        F.col("id") if "id" in games.columns else F.lit(None).cast("string").alias("id")
    )
    labelled = with_label(games).filter(has_valid_label())
    return split_at_random(labelled.select(game_id, *RATINGS, "label"))


def train_with_holdout(
    examples: DataFrame, model_store: VersionedStore, settings: TrainingSettings
) -> float | None:
    """Fit a model on the train split, save it to `model_store` and return its holdout accuracy."""
    example_counts = cut_lineage(aggregate_examples(examples, "split"))
    is_train = F.col("split") == "train"
    model = TrainingSet(
        example_counts.filter(is_train), settings.encoding, stored=True
    ).fit(settings)
    holdout_df = model.encode(example_counts.filter(~is_train))
    accuracy = holdout_df.agg(model.forecast().accuracy()).first()[0]
    log.info("Hold-out accuracy of the winner model: %s", accuracy)
    model_store.add(
        lambda path: model.save(examples.sparkSession, path, test_accuracy=accuracy)
    )
    return accuracy

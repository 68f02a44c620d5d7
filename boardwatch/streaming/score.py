"""Scoring the live topic with the winner classifier."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boardwatch.models.holdout import split_examples, train_with_holdout
from boardwatch.models.linear import TrainingSettings, WinnerModel
from boardwatch.operators.wire import decode, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    LIVE_GAME_SCHEMA,
    LIVE_TOPIC,
    TABLE_SCHEMAS,
    STRING,
    make_schema,
)
from boardwatch.sinks.tables import VersionedStore
from boardwatch.sources.training import read_training
from boardwatch.streaming.ingest import IndexJob


def live_stream_score(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
    penalty: float = TrainingSettings.penalty,
    model: str | None = None,
) -> DataFrame:
    """Train the winner classifier, then append every live record with its prediction to a table.

    If `model` points to the model directory of another job, such as `winner_model_tuning`, use its
    latest version instead of training. A numeric model makes no prediction for implausible ratings.
    """
    scorer = LiveScorer(spark, options)
    scorer.provide_model(
        data_dir, training_csv, model, TrainingSettings(penalty=penalty)
    )
    return scorer.run(data_dir)


class LiveScorer(IndexJob):
    """Scores every live-topic message, including malformed ones, with the model saved in `model`."""

    topics = (LIVE_TOPIC,)
    table = "live_docs"
    schema = make_schema(TABLE_SCHEMAS[table], predicted_label=STRING)

    def provide_model(
        self,
        data_dir: str,
        training_csv: str | None = None,
        model: str | None = None,
        settings: TrainingSettings = TrainingSettings(),
    ) -> None:
        """Copy `model` or train a new one if none is saved yet. Restarts reuse the saved model."""
        if self._models.latest() is not None:
            return
        if model:
            self._models.add(
                partial(
                    self._latest_of(VersionedStore(self.spark, model)).save, self.spark
                )
            )
        else:
            games = read_training(self.spark, data_dir, training_csv)
            train_with_holdout(split_examples(games), self._models, settings)

    def games(self, messages: DataFrame) -> DataFrame:
        snapshots = decode(messages.filter(is_snapshot()), *LIVE_GAME_SCHEMA.names)
        return self._latest_of(self._models).predict(snapshots)

    def _latest_of(self, model_store: VersionedStore) -> WinnerModel:
        model_path = model_store.latest()
        if model_path is None:
            raise FileNotFoundError(
                "There is no saved model to score with; train one first."
            )
        return WinnerModel.load(self.spark, model_path)

    @property
    def _models(self) -> VersionedStore:
        return VersionedStore(self.spark, self.path("model"))

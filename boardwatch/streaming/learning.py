"""Streaming model evaluation and retraining on incoming game results."""

from __future__ import annotations

import math
from datetime import date
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.folders import AtomicFolder
from boardwatch.functions.chess import outcome, has_valid_ratings
from boardwatch.functions.times import EPOCH, to_day
from boardwatch.models.examples import (
    clean_examples,
    merge_example_counts,
    aggregate_examples,
)
from boardwatch.models.linear import PROBABILITY_SETTINGS, WinnerModel, with_models
from boardwatch.operators.wire import SEND_ORDER, decode, is_result, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    DOUBLE,
    ENDED_TOPIC,
    INT,
    LIVE_TOPIC,
    LONG,
    RATINGS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.session import cached, cut_lineage, map_concurrently
from boardwatch.sinks.tables import (
    AppendTable,
    DayPartitionedTable,
    VersionedStore,
    days_of,
)
from boardwatch.sources.training import read_training
from boardwatch.streaming.homes import aggregate_by_game
from boardwatch.streaming.job import MergeJob, QueryGroup

# The initial model version, fitted on the training games only.
FIRST_VERSION = EPOCH.date()
MIN_NEW_GAMES = 10

_EXAMPLE_SCHEMA = make_schema(white_rating=INT, black_rating=INT, label=STRING)
_VERSIONED_FORECAST_SCHEMA = make_schema(
    make_schema(
        message_id=LONG,
        sent_at=TIMESTAMP_NTZ,
        id=STRING,
        white_rating=INT,
        black_rating=INT,
    ),
    make_schema(model_version=DATE, predicted_label=STRING),
    make_schema(p_black=DOUBLE, p_draw=DOUBLE, p_white=DOUBLE),
)


def stream_prediction_accuracy(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
) -> DataFrame:
    """Forecast live games and update daily evaluation metrics as results arrive."""
    return ForecastEvaluator(
        spark, options, read_training(spark, data_dir, training_csv)
    ).run(data_dir)


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
    min_new_games: int = MIN_NEW_GAMES,
) -> DataFrame:
    """Score the live topic with a model retrained daily, recording the model version per row.

    Training and scoring are separate queries, so scoring never blocks on a fit. An `availableNow`
    run finishes training first, so each day is scored with its own version.
    """
    options = options.resolved(spark)
    model_store = DailyModelStore(spark, f"{options.target}/models")
    trainer = Retrainer(spark, options.for_stage("train"), model_store, min_new_games)
    trainer.begin_with(read_training(spark, data_dir, training_csv))
    scorer = RefreshingScorer(spark, options.for_stage("score"), model_store)
    with QueryGroup(spark, data_dir, options) as queries:
        queries.start(trainer)
        queries.finish_stage()
        queries.start(scorer)
        queries.finish()
    return scorer.result()


class IncrementalAggregateJob(MergeJob):
    """Maintains each game's latest entry in `entries` and the totals per result day in `sums`.

    `prepare` returns each game's `id`, partition `day`, `ended_on`, `keys` and `figures`. An update
    retracts the previous entry from the totals and adds the new one, so a correction can also move
    a game to a different result day.
    """

    output_mode = "update"
    keys: ClassVar[StructType] = make_schema()
    figures: ClassVar[StructType]

    def __init__(self, spark: SparkSession, options: RunOptions):
        super().__init__(spark, options)
        sums_schema = make_schema(self.keys, self.figures, day=DATE)
        self.entries = DayPartitionedTable(
            spark,
            self.path("entries"),
            make_schema(sums_schema, id=STRING, ended_on=DATE),
        )
        self.sums = DayPartitionedTable(spark, self.path("sums"), sums_schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        entries = cut_lineage(batch)
        if not self.sums.has(batch_id):
            previous_entries = self.entries.read(days_of(entries), entries.select("id"))
            self.post(
                batch_id,
                self._signed(previous_entries, -1).union(self._signed(entries, 1)),
            )
        self.entries.replace(batch_id, entries, entries.select("day", "id"))

    def post(self, batch_id: int, deltas: DataFrame) -> None:
        totals = [F.sum(name).alias(name) for name in self.figures.names]
        group_cols = ["day", *self.keys.names]
        self.sums.merge(
            batch_id, deltas, lambda df: df.groupBy(*group_cols).agg(*totals)
        )

    def is_applied(self, batch_id: int) -> bool:
        return self.entries.has(batch_id)

    def _signed(self, entries: DataFrame, sign: int) -> DataFrame:
        signed_metrics = [
            (F.col(name) * sign).alias(name) for name in self.figures.names
        ]
        return entries.select(
            *self.keys.names, *signed_metrics, F.col("ended_on").alias("day")
        )


class ForecastEvaluator(IncrementalAggregateJob):
    """Evaluates the forecast for each game's first rated snapshot against its latest result.

    Both are kept in Spark's state store for every game. An outcome with zero predicted probability
    has infinite log loss, which cannot be retracted from a sum, so those games are counted
    separately in `ruled_out`.
    """

    figures = make_schema(games=LONG, loss=DOUBLE, ruled_out=LONG, correct=LONG)

    def __init__(
        self, spark: SparkSession, options: RunOptions, training_games: DataFrame
    ):
        super().__init__(spark, options)
        self._training_games = training_games

    @cached_property
    def model(self) -> WinnerModel:
        """The model stored under `model`, fitted on the first run and reused by later runs."""
        model_store = VersionedStore(self.spark, self.path("model"))
        if model_store.latest() is None:
            example_counts = aggregate_examples(clean_examples(self._training_games))
            model_store.add(
                partial(
                    WinnerModel.fit(example_counts, PROBABILITY_SETTINGS).save,
                    self.spark,
                )
            )
        return WinnerModel.load(self.spark, model_store.latest())

    def prepare(self, messages: DataFrame) -> DataFrame:
        sort_key = F.struct(*SEND_ORDER)
        is_rated = is_snapshot() & has_valid_ratings()
        result = F.struct(
            to_day("sent_at").alias("ended_on"), outcome().alias("outcome")
        )
        games = aggregate_by_game(
            decode(messages, "id", *RATINGS, "winner"),
            F.col("sent_at"),
            F.min_by(F.struct(*RATINGS), F.when(is_rated, sort_key)).alias("first"),
            F.max_by(result, F.when(is_result(), sort_key)).alias("last"),
        )
        labeled_games = games.select("id", "day", "first.*", "last.*").dropna()
        forecast = self.model.forecast()
        loss = -forecast.log_probability(F.col("outcome"))
        return labeled_games.select(
            *("id", "day", "ended_on"),
            F.lit(1).alias("games"),
            F.when(loss == math.inf, 0.0).otherwise(loss).alias("loss"),
            (loss == math.inf).cast("long").alias("ruled_out"),
            (forecast.label() == F.col("outcome")).cast("long").alias("correct"),
        )

    def result(self) -> DataFrame:
        mean_loss = F.when(F.col("ruled_out") > 0, math.inf).otherwise(
            F.col("loss") / F.col("games")
        )
        daily_totals = self.sums.read().filter(F.col("games") > 0)
        return daily_totals.select(
            "day", "games", mean_loss.alias("log_loss"), "correct"
        )


class DailyModelStore:
    """Stores one model per `day=D` directory, trained without results from day D or later."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = AtomicFolder(spark, path)

    def days(self) -> set[date]:
        return set(map(date.fromisoformat, self._folder.values_of("day")))

    def load(self, day: date) -> WinnerModel:
        return WinnerModel.load(self._spark, self._folder.child(f"day={day}"))

    def fit(self, day: date, example_counts: DataFrame) -> None:
        model = WinnerModel.fit(example_counts, PROBABILITY_SETTINGS)
        self._folder.create(f"day={day}", partial(model.save, self._spark))


class Retrainer(IncrementalAggregateJob):
    """Aggregates each game's latest result and fits a day's model when its first result arrives.

    Each version is fitted on the training games plus the results of earlier days. A day is skipped
    if fewer than `min_new_games` have arrived since the last version, so outlier dates do not
    trigger extra fits.
    """

    topics = (ENDED_TOPIC,)
    keys = _EXAMPLE_SCHEMA
    figures = make_schema(games=LONG)

    def __init__(
        self,
        spark: SparkSession,
        options: RunOptions,
        model_store: DailyModelStore,
        min_new_games: int,
    ):
        super().__init__(spark, options)
        self._versions = model_store
        self._min_new_games = min_new_games
        self._history = VersionedStore(spark, self.path("training_tallies"))

    def begin_with(self, training_games: DataFrame) -> None:
        """Aggregate the training games and fit the initial model, unless an earlier run did so."""
        if self._history.latest() is None:
            int_ratings = {name: F.col(name).cast("int") for name in RATINGS}
            example_counts = aggregate_examples(
                clean_examples(training_games)
            ).withColumns(int_ratings)
            self._history.add(example_counts.write.parquet)
        if FIRST_VERSION not in self._versions.days():
            self._versions.fit(FIRST_VERSION, self._training_tallies())

    def prepare(self, messages: DataFrame) -> DataFrame:
        sort_key = F.struct(*SEND_ORDER)
        result = F.struct(to_day("sent_at").alias("ended_on"), outcome().alias("label"))
        games = aggregate_by_game(
            decode(messages.filter(is_result()), "id", *RATINGS, "winner"),
            F.col("sent_at"),
            F.max_by(F.struct(*RATINGS), F.when(has_valid_ratings(), sort_key)).alias(
                "rated"
            ),
            F.max_by(result, sort_key).alias("last"),
        )
        return games.select(
            "id", "day", "rated.*", "last.*", F.lit(1).alias("games")
        ).dropna()

    def post(self, batch_id: int, deltas: DataFrame) -> None:
        if new_days := days_of(deltas) - self.sums.days():
            example_counts = cut_lineage(self.sums.read().unionByName(deltas))

            def fit_version(day: date) -> None:
                prior_counts = example_counts.filter(F.col("day") < day).drop("day")
                self._versions.fit(
                    day,
                    merge_example_counts(
                        prior_counts.unionByName(self._training_tallies())
                    ),
                )

            map_concurrently(
                self.spark, fit_version, self._due(new_days, example_counts)
            )
        super().post(batch_id, deltas)

    def result(self) -> DataFrame:
        return self.sums.read().filter(F.col("games") > 0)

    def _due(self, new_days: set[date], example_counts: DataFrame) -> list[date]:
        fitted_days = self._versions.days()
        days_to_fit = []
        games_since_fit = 0
        for day, game_count in sorted(
            example_counts.groupBy("day").agg(F.sum("games")).collect()
        ):
            if day in fitted_days:
                games_since_fit = 0
            elif day in new_days and games_since_fit >= self._min_new_games:
                days_to_fit.append(day)
                games_since_fit = 0
            games_since_fit += game_count
        return days_to_fit

    def _training_tallies(self) -> DataFrame:
        return self._history.read(make_schema(self.keys, self.figures))


class RefreshingScorer(MergeJob):
    """Scores each snapshot with its point-in-time model version and appends it to `forecasts`.

    Uses the latest committed version dated on or before the snapshot's send date. Snapshots without
    two valid ratings get no forecast.
    """

    topics = (LIVE_TOPIC,)

    def __init__(
        self, spark: SparkSession, options: RunOptions, model_store: DailyModelStore
    ):
        super().__init__(spark, options)
        self.forecasts = AppendTable(
            spark, self.path("forecasts"), _VERSIONED_FORECAST_SCHEMA
        )
        self._versions = model_store

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages.filter(is_snapshot()), "id", *RATINGS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as snapshots:
            committed_versions = self._versions.days()
            version_by_day = {
                day: max(
                    (version for version in committed_versions if version <= day),
                    default=FIRST_VERSION,
                )
                for day in {FIRST_VERSION, *days_of(snapshots, F.col("sent_at"))}
            }
            version_map = F.map_from_arrays(
                F.lit(list(version_by_day)), F.lit(list(version_by_day.values()))
            )
            versioned = snapshots.withColumn(
                "model_version", version_map[to_day("sent_at")]
            )
            models = {
                version: self._versions.load(version)
                for version in set(version_by_day.values())
            }
            scoring_input, forecast = with_models(versioned, "model_version", models)
            label = forecast.label().alias("predicted_label")
            self.forecasts.append(
                batch_id, scoring_input.select("*", label, *forecast.probabilities())
            )

    def is_applied(self, batch_id: int) -> bool:
        return self.forecasts.has(batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.read()

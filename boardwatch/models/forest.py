"""Random forest challenger to the linear models, using speed, ratings and rating difference."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.folders import AtomicFolder
from boardwatch.functions.chess import OUTCOMES, prediction_label
from boardwatch.models.examples import SEED
from boardwatch.operators.joins import lookup
from boardwatch.schemas import RATINGS
from boardwatch.session import cut_lineage

# Outcomes are mostly noise, so use shallow trees with large leaves to limit overfitting.
TREES = 20
MAX_DEPTH = 4
MIN_LEAF_SHARE = 0.02

# Speed is target-encoded as the deviation of its outcome rates from the global rates. Each speed
# is smoothed with this many pseudo-games at the global rates, so rare speeds do not overfit.
PRIOR_GAMES = 50

_BIAS_COLUMNS = [f"lean_to_{outcome}" for outcome in OUTCOMES]
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOMES)}}


@dataclass(frozen=True, eq=False)
class WinnerForest:
    speeds: DataFrame
    forest: RandomForestClassificationModel

    @classmethod
    def fit(cls, example_counts: DataFrame) -> WinnerForest:
        """Fit on aggregated examples that include `speed` as a grouping key."""
        example_counts = cut_lineage(example_counts)
        if example_counts.isEmpty():
            raise ValueError(
                "There is no training game with a valid label and two ratings."
            )
        speed_biases = cut_lineage(_compute_speed_biases(example_counts))

        label_index = F.array_position(F.lit(list(OUTCOMES)), F.col("label")) - 1.0
        label = label_index.alias("label", metadata=_LABEL_METADATA)
        examples = _with_features(example_counts, speed_biases).select(
            label, "features", "games"
        )
        classifier = RandomForestClassifier(
            weightCol="games",
            numTrees=TREES,
            maxDepth=MAX_DEPTH,
            minWeightFractionPerNode=MIN_LEAF_SHARE,
            featureSubsetStrategy="all",
            seed=SEED,
        )
        return cls(speed_biases, classifier.fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WinnerForest:
        speed_biases = spark.read.parquet(f"{path}/speeds")
        return cls(speed_biases, RandomForestClassificationModel.load(f"{path}/forest"))

    def save(self, spark: SparkSession, path: str, **metrics: float | None) -> None:
        AtomicFolder(spark, path).write_text(
            "model.json", json.dumps({"metrics": metrics}, indent=2)
        )
        self.speeds.write.parquet(f"{path}/speeds")
        self.forest.save(f"{path}/forest")

    def predict(self, games: DataFrame) -> DataFrame:
        """Add `predicted_label`, `p_black`, `p_draw` and `p_white`. Ratings must not be null."""
        scored = self.forest.transform(_with_features(games, self.speeds))
        probabilities = vector_to_array(F.col("probability"))
        return scored.select(
            *games.columns,
            prediction_label(F.col("prediction")).alias("predicted_label"),
            *[
                probabilities[i].alias(f"p_{outcome}")
                for i, outcome in enumerate(OUTCOMES)
            ],
        )


def _compute_speed_biases(example_counts: DataFrame) -> DataFrame:
    game_count = F.sum("games")
    outcome_counts = [
        F.sum(F.col("games") * (F.col("label") == label).cast("int"))
        for label in OUTCOMES
    ]
    global_rates = example_counts.agg(
        *[count / game_count for count in outcome_counts]
    ).first()
    biases = [
        (count - rate * game_count) / (game_count + PRIOR_GAMES)
        for count, rate in zip(outcome_counts, global_rates)
    ]
    return (
        example_counts.dropna(subset="speed")
        .groupBy("speed")
        .agg(*biases)
        .toDF("speed", *_BIAS_COLUMNS)
    )


def _with_features(games: DataFrame, speed_biases: DataFrame) -> DataFrame:
    """Add the `features` vector. Null or unseen speeds get zero bias."""
    white, black = (F.col(name).cast("double") for name in RATINGS)
    features = F.array(white, black, white - black, *map(F.zeroifnull, _BIAS_COLUMNS))
    return lookup(games, speed_biases, ["speed"]).withColumn(
        "features", array_to_vector(features)
    )

"""Logistic regression models that predict a game's outcome from the two ratings.

Models are fitted with Spark ML. A fitted model has only nine coefficients, so inference is a column
expression, which runs in generated code for both batch and streaming queries.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from boardwatch.folders import AtomicFolder
from boardwatch.functions.chess import OUTCOMES, has_valid_ratings
from boardwatch.models.dictionaries import Dictionaries
from boardwatch.operators.literals import literal_table
from boardwatch.schemas import DOUBLE, RATINGS, select_fields, make_schema
from boardwatch.session import cut_lineage

log = logging.getLogger(__name__)

# 'indexed' encodes a rating as its string index in the training data; 'numeric' uses its value.
Encoding = Literal["indexed", "numeric"]

# One outcome's (intercept, white feature weight, black feature weight).
Coefficients = tuple[float, float, float]

_ZERO_PROBABILITY_COEFFICIENTS: Coefficients = (-math.inf, 0.0, 0.0)
_ZERO_COEFFICIENTS: Coefficients = (0.0, 0.0, 0.0)

_EXAMPLE_COLUMNS = ("label", "games", "x", "y")

# Fitting runs one job per iteration, and startup overhead would dominate smaller tasks.
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The defaults match the classifier for the live topic."""

    encoding: Encoding = "indexed"
    one_vs_rest: bool = True
    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 100
    tolerance: float = 1e-6


# Multinomial maximum likelihood, for when the probabilities themselves matter.
PROBABILITY_SETTINGS = TrainingSettings(
    "numeric", one_vs_rest=False, penalty=0.0, tolerance=1e-7
)


class Prediction:
    """Column expressions for a model's per-row predictions. All are null if a feature is null."""

    def __init__(self, lines: Column | Sequence[Coefficients], encoding: Encoding):
        white, black = _feature_columns(encoding)
        self._margins = {
            outcome: lines[i][0] + lines[i][1] * white + lines[i][2] * black
            for i, outcome in enumerate(OUTCOMES)
        }
        self._highest = F.greatest(*self._margins.values())

    def label(self) -> Column:
        """Return the outcome with the highest margin, breaking ties alphabetically."""
        return F.coalesce(
            *[F.when(m == self._highest, o) for o, m in self._margins.items()]
        )

    def log_probability(self, outcome: Column) -> Column:
        margin = F.coalesce(
            *[F.when(outcome == o, m) for o, m in self._margins.items()]
        )
        sum_exp = sum(F.exp(m - self._highest) for m in self._margins.values())
        return margin - self._highest - F.log(sum_exp)

    def probabilities(self) -> list[Column]:
        """Return the softmax probabilities `p_black`, `p_draw` and `p_white`."""
        return [F.exp(self.log_probability(F.lit(o))).alias(f"p_{o}") for o in OUTCOMES]

    def accuracy(self) -> Column:
        """Return an aggregate expression for accuracy, weighted by `games`."""
        return _game_weighted_mean((self.label() == F.col("label")).cast("int"))

    def log_loss(self) -> Column:
        """Return an aggregate expression for the mean of -ln(P(label)), weighted by `games`."""
        return _game_weighted_mean(-self.log_probability(F.col("label")))


@dataclass(frozen=True)
class WinnerModel:
    """A fitted model. `lines` maps the training labels, in alphabetical order, to coefficients."""

    settings: TrainingSettings
    lines: Mapping[str, Coefficients]
    dictionaries: Dictionaries | None = None

    @classmethod
    def fit(
        cls, example_counts: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> WinnerModel:
        return TrainingSet(example_counts, settings.encoding).fit(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WinnerModel:
        payload = json.loads(AtomicFolder(spark, path).read_text("model.json"))
        settings = TrainingSettings(**payload["settings"])
        coefficients_by_label = {
            label: tuple(values) for label, values in payload["lines"].items()
        }
        if settings.encoding == "numeric":
            return cls(settings, coefficients_by_label)
        return cls(
            settings,
            coefficients_by_label,
            Dictionaries.load(spark, f"{path}/dictionaries"),
        )

    def save(self, spark: SparkSession, path: str, **metrics: float | None) -> None:
        """Write the model and any `metrics` to `model.json`, and save the dictionaries if present."""
        payload = {
            "settings": asdict(self.settings),
            "lines": self.lines,
            "metrics": metrics,
        }
        AtomicFolder(spark, path).write_text(
            "model.json", json.dumps(payload, indent=2)
        )
        if self.dictionaries:
            self.dictionaries.save(f"{path}/dictionaries")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the rating index columns that `forecast` needs. This is a no-op for numeric models."""
        return self.dictionaries.encode(df, RATINGS) if self.dictionaries else df

    def forecast(self) -> Prediction:
        return Prediction(self.all_lines(), self.settings.encoding)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_label` and `prediction`, its zero-based index in the model's labels."""
        predictions = self.encode(df).withColumn(
            "predicted_label", self.forecast().label()
        )
        label_index = (
            F.array_position(F.lit(list(self.lines)), F.col("predicted_label")) - 1.0
        )
        return predictions.select(
            *df.columns, label_index.alias("prediction"), "predicted_label"
        )

    def all_lines(self) -> list[Coefficients]:
        """Return coefficients for every outcome. Outcomes unseen in training get zero probability."""
        return [
            self.lines.get(outcome, _ZERO_PROBABILITY_COEFFICIENTS)
            for outcome in OUTCOMES
        ]


def with_models(
    df: DataFrame, key: str, models: Mapping[object, WinnerModel]
) -> tuple[DataFrame, Prediction]:
    """Join each row to the numeric model for its `key`, dropping rows that have no model.

    The models are already in memory, so broadcasting their coefficients is safe.
    """
    schema = make_schema(
        select_fields(df.schema, key), _lines=ArrayType(ArrayType(DOUBLE))
    )
    coefficient_rows = [
        (key_value, model.all_lines()) for key_value, model in models.items()
    ]
    joined = df.join(
        F.broadcast(literal_table(df.sparkSession, coefficient_rows, schema)), key
    )
    return joined, Prediction(F.col("_lines"), "numeric")


class TrainingSet:
    """Aggregated examples whose encoding and statistics are computed once and reused across fits.

    The input is read several times, so it is checkpointed unless `stored` marks it as materialized.
    """

    def __init__(
        self, example_counts: DataFrame, encoding: Encoding, *, stored: bool = False
    ):
        self._dictionaries = None
        df = example_counts if stored else cut_lineage(example_counts)
        if encoding == "indexed":
            self._dictionaries = Dictionaries.fit(
                df, ["label", *RATINGS], weight="games"
            )
            df = cut_lineage(self._dictionaries.encode(df, RATINGS))
        else:
            df = df.withColumns({name: F.col(name).cast("int") for name in RATINGS})
        self._rows = df.select("label", "games", *_feature_columns(encoding)).toDF(
            *_EXAMPLE_COLUMNS
        )

        x, y = F.col("x"), F.col("y")
        moment_exprs = [
            _game_weighted_mean(term) for term in (x, y, x * x, x * y, y * x, y * y)
        ]
        labels, num_rows, num_games, *moments = self._rows.agg(
            F.collect_set("label"), F.count("*"), F.sum("games"), *moment_exprs
        ).first()
        self._rows = self._rows.coalesce(1 + num_rows // _ROWS_PER_TASK)
        self._labels = sorted(labels)
        if len(self._labels) > 1:
            self._mean = np.array(moments[:2])
            population_covariance = np.reshape(moments[2:], (2, 2)) - np.outer(
                self._mean, self._mean
            )
            self._covariance = population_covariance * num_games / (num_games - 1)

    def fit(self, settings: TrainingSettings) -> WinnerModel:
        if len(self._labels) < 2:
            log.warning(
                "Nothing to learn from the labels %s; the model is flat.", self._labels
            )
            coefficients_by_label = dict.fromkeys(
                self._labels or OUTCOMES, _ZERO_COEFFICIENTS
            )
            return WinnerModel(settings, coefficients_by_label, self._dictionaries)

        # Standardise here because Spark ML treats weights as reliability weights rather than
        # frequency weights, which gives a different variance.
        basis = self._basis(decorrelate=settings.penalty == 0)
        regression = LogisticRegression(
            weightCol="games",
            standardization=False,
            regParam=settings.penalty,
            elasticNetParam=settings.l1_share if settings.penalty else 0.0,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        )
        if settings.one_vs_rest:
            one_vs_rest = OneVsRest(
                classifier=regression, weightCol="games", parallelism=len(self._labels)
            )
            models = one_vs_rest.fit(self._examples(basis)).models
            fitted_params = [
                (model.intercept, model.coefficients.toArray()) for model in models
            ]
        else:
            model = regression.setFamily("multinomial").fit(self._examples(basis))
            fitted_params = zip(
                model.interceptVector.toArray(), model.coefficientMatrix.toArray()
            )

        coefficients_by_label = {}
        for label, (intercept, coefficients) in zip(
            self._labels, fitted_params, strict=True
        ):
            weights = basis @ coefficients
            coefficients_by_label[label] = (
                float(intercept - self._mean @ weights),
                *weights.tolist(),
            )
        return WinnerModel(settings, coefficients_by_label, self._dictionaries)

    def _basis(self, decorrelate: bool) -> np.ndarray:
        """Return the matrix that scales centred features to unit variance and zeroes constant ones.

        Opponents' ratings are correlated, which slows convergence. Without regularisation the
        optimal fit does not depend on the basis, so the features can safely be decorrelated.
        """
        variances = np.diag(self._covariance)
        axes = np.eye(2)
        if decorrelate:
            variances, axes = np.linalg.eigh(self._covariance)
        epsilon = 1e-12 * (1 + self._mean @ self._mean)
        return axes / np.sqrt(np.where(variances > epsilon, variances, np.inf))

    def _examples(self, basis: np.ndarray) -> DataFrame:
        x, y = (F.col(name) - mean for name, mean in zip("xy", self._mean.tolist()))
        features = F.array([x * a + y * b for a, b in basis.T.tolist()])
        return self._rows.select(
            (F.array_position(F.lit(self._labels), F.col("label")) - 1.0).alias(
                "label"
            ),
            array_to_vector(features).alias("features"),
            "games",
        )


def _feature_columns(encoding: Encoding) -> list[Column]:
    if encoding == "indexed":
        return [F.col(f"{name}_index").cast("double") for name in RATINGS]
    return [F.when(has_valid_ratings(), F.col(name).cast("double")) for name in RATINGS]


def _game_weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("games")) / F.sum("games")

"""Row-wise NumPy reference implementations of the winner models, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

from boardwatch.functions.chess import OUTCOMES
from boardwatch.schemas import RATINGS

# Maps a game to a probability for each outcome.
Model = Callable[[dict], np.ndarray]


def get_labelled_examples(games: Iterable[dict]) -> list[dict]:
    rows = [
        g | {"label": "draw" if g["winner"] is None else g["winner"]} for g in games
    ]
    return [row for row in rows if row["label"] in OUTCOMES]


def clean(games: Iterable[dict]) -> list[dict]:
    def is_valid_rating(text):
        return re.fullmatch("[0-9]{1,4}", text or "") and int(text) > 0

    return [
        game
        for game in get_labelled_examples(games)
        if all(is_valid_rating(game[name]) for name in RATINGS)
    ]


def is_plausible(game: dict) -> bool:
    return all(1 <= (game[name] or 0) <= 9999 for name in RATINGS)


def numbers(game: dict) -> list[float]:
    return [float(game[name]) for name in RATINGS]


def fit_rating_indexer(examples: list[dict]) -> Callable[[dict], list[float]]:
    """Return a function that encodes each rating as its index in the sorted training strings."""
    categories = {
        name: sorted({game[name] for game in examples} - {None}) for name in RATINGS
    }

    def get_index(name, rating):
        is_known = rating is not None and str(rating) in categories[name]
        return (
            categories[name].index(str(rating)) if is_known else len(categories[name])
        )

    return lambda game: [get_index(name, game[name]) for name in RATINGS]


def fit_multinomial(examples: list[dict]) -> Model:
    def softmax(logits):
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    return _fit_proximal_gradient(examples, numbers, softmax, penalty=0.0)


def one_vs_rest(examples: list[dict], feature_fn: Callable, penalty: float) -> Model:
    return _fit_proximal_gradient(
        examples, feature_fn, lambda logits: 1 / (1 + np.exp(-logits)), penalty
    )


def predict_label(model: Model, game: dict) -> str:
    return OUTCOMES[model(game).argmax()]


def _fit_proximal_gradient(
    examples: list[dict], feature_fn: Callable, inverse_link: Callable, penalty: float
) -> Model:
    """Fit by proximal gradient descent on standardised features (elastic net, L1 ratio 0.8)."""
    raw_features = np.array([feature_fn(game) for game in examples])
    mean = raw_features.mean(axis=0)
    std = raw_features.std(axis=0, ddof=1)
    inputs = (raw_features - mean) / std
    targets = np.array(
        [[game["label"] == outcome for outcome in OUTCOMES] for game in examples]
    )
    intercepts, weights = np.zeros(3), np.zeros((2, 3))
    for _ in range(1500):
        errors = inverse_link(intercepts + inputs @ weights) - targets
        intercepts -= errors.mean(axis=0)
        raw_weights = weights - inputs.T @ errors / len(inputs)
        weights = (
            np.sign(raw_weights)
            * np.maximum(abs(raw_weights) - 0.8 * penalty, 0)
            / (1 + 0.2 * penalty)
        )
    return lambda game: inverse_link(
        intercepts + (feature_fn(game) - mean) / std @ weights
    )

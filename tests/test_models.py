"""Test the model jobs against row-level NumPy reference models and held-out games."""

import csv
import json
import math
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from statistics import fmean
from threading import Event

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from boardwatch.functions.chess import OUTCOMES
from boardwatch.models.dictionaries import Dictionaries
from boardwatch.models.examples import SEED, clean_examples, aggregate_examples
from boardwatch.models.forest import WinnerForest
from boardwatch.models.linear import PROBABILITY_SETTINGS, TrainingSettings, WinnerModel
from boardwatch.plans import training, validation
from boardwatch.schemas import RATINGS
from boardwatch.sinks.tables import VersionedStore
from boardwatch.sources.training import MULTILINE_MARKER, read_training
from boardwatch.streaming import learning, score
from tests import plain_models as plain
from tests.awkward import TOPIC_START, get_latest_games, make_message, write_table
from tests.compare import assert_same_rows, fetch_decoded_messages, fetch_table_rows


@pytest.fixture(scope="module")
def examples(awkward):
    return plain.clean(awkward["training_games"])


@pytest.fixture(scope="module")
def chances(examples):
    return plain.fit_multinomial(examples)


@pytest.fixture(scope="module")
def messages(awkward_dir):
    return sorted(
        fetch_decoded_messages(awkward_dir),
        key=lambda m: (m["sent_at"], m["message_id"]),
    )


def collect_as_dicts(df):
    return [row.asDict() for row in df.collect()]


def load_saved_model(options):
    return json.loads(Path(options.target, "model/version=0/model.json").read_text())


def assert_predictions_match(model, rows):
    for row in rows:
        assert OUTCOMES[int(row["prediction"])] == row["predicted_label"]
        assert model(row)[int(row["prediction"])] == pytest.approx(
            model(row).max(), abs=1e-3
        )


def evaluate_model(model, games):
    """Return the game count, mean log loss and number of correct predictions."""
    losses = [-math.log(model(game)[OUTCOMES.index(game["label"])]) for game in games]
    return (
        len(games),
        fmean(losses),
        sum(plain.predict_label(model, g) == g["label"] for g in games),
    )


def add_outcome_label(message):
    is_decisive = message["winner"] in ("white", "black")
    return message | {"label": message["winner"] if is_decisive else "draw"}


@pytest.mark.parametrize("encoding", ["indexed", "numeric"])
@pytest.mark.parametrize("penalty", [0.0, 0.01, 0.3])
def test_aggregated_fit_matches_row_level_fit(
    spark, awkward_dir, examples, encoding, penalty
):
    counts_df = aggregate_examples(clean_examples(read_training(spark, awkward_dir)))
    model = WinnerModel.fit(counts_df, TrainingSettings(encoding, penalty=penalty))
    coefficients = np.array(list(model.lines.values()))
    featurize = (
        plain.fit_rating_indexer(examples) if encoding == "indexed" else plain.numbers
    )
    reference_model = plain.one_vs_rest(examples, featurize, penalty)
    for game in examples:
        margins = coefficients @ [1, *featurize(game)]
        assert 1 / (1 + np.exp(-margins)) == pytest.approx(
            reference_model(game), abs=2e-4
        )


def test_dictionary_encoding_matches_string_indexer(spark, awkward_dir):
    games_df = read_training(spark, awkward_dir).select("white_rating")
    train_df = games_df.filter("white_rating NOT LIKE '%5%'")
    indexer = StringIndexer(
        inputCol="white_rating", outputCol="wanted", handleInvalid="keep"
    )
    indexed_df = (
        indexer.setStringOrderType("alphabetAsc").fit(train_df).transform(games_df)
    )
    rows = (
        Dictionaries.fit(train_df, ["white_rating"])
        .encode(indexed_df, ["white_rating"])
        .collect()
    )
    assert [row.white_rating_index for row in rows] == [row.wanted for row in rows]
    assert {row.white_rating_unseen for row in rows} == {True, False}


@pytest.mark.parametrize("settings", [TrainingSettings(), PROBABILITY_SETTINGS])
@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], (0.0, "black")),
        (["white"], (0.0, "white")),
        (["draw", "white", "white"], (1.0, "white")),
    ],
)
def test_fit_handles_missing_labels_and_constant_ratings(
    spark, settings, labels, predicted
):
    game_df = spark.sql("SELECT '1500' AS white_rating, '1500' AS black_rating")
    train_df = game_df.withColumn(
        "label", F.explode(F.lit(labels).cast("array<string>"))
    )
    assert (
        WinnerModel.fit(aggregate_examples(train_df), settings)
        .predict(game_df)
        .first()[2:]
        == predicted
    )


@pytest.mark.parametrize("penalty", [TrainingSettings.penalty, 0.01])
def test_training_with_holdout_split(spark, awkward, awkward_dir, options, penalty):
    rows = collect_as_dicts(
        training.winner_model_train(spark, awkward_dir, options, penalty=penalty)
    )
    valid_rows = plain.get_labelled_examples(awkward["training_games"])
    columns = ("id", *RATINGS, "label")
    assert_same_rows(
        *(
            [[row[name] for name in columns] for row in dataset]
            for dataset in (rows, valid_rows)
        )
    )
    rejected_df = spark.read.parquet(f"{options.target}/rejected")
    assert rejected_df.count() == len(awkward["training_games"]) - len(valid_rows) > 0

    train_rows = [row for row in rows if row["split"] == "train"]
    assert abs(len(train_rows) - 0.8 * len(rows)) <= 2 * math.sqrt(len(rows)) + 1
    assert_predictions_match(
        plain.one_vs_rest(train_rows, plain.fit_rating_indexer(train_rows), penalty),
        rows,
    )
    accuracy = fmean(
        r["predicted_label"] == r["label"] for r in rows if r["split"] == "test"
    )
    assert {row["test_accuracy"] for row in rows} == {accuracy}
    assert load_saved_model(options)["metrics"] == {"test_accuracy": accuracy}


def test_training_from_csv_without_ids(spark, examples, tmp_path):
    with open(tmp_path / "games.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, ["opening_name", "winner", *RATINGS], extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(examples)
    (tmp_path / MULTILINE_MARKER).touch()
    rows = training.winner_model_train(spark, "", training_csv=str(tmp_path)).collect()
    assert Counter(row.label for row in rows) == Counter(
        game["label"] for game in examples
    )


def test_stream_scoring_uses_holdout_model(strained, awkward_dir, messages):
    rows = collect_as_dicts(
        training.winner_model_train(strained, awkward_dir, penalty=0.01)
    )
    train_rows = [row for row in rows if row["split"] == "train"]
    scored_df = score.live_stream_score(strained, awkward_dir, penalty=0.01)
    columns = scored_df.columns[:-2]
    live_messages = [message for message in messages if message["topic"] == "real_time"]
    assert_same_rows(
        scored_df.select(columns),
        [[m[name] for name in columns] for m in live_messages],
    )
    assert_predictions_match(
        plain.one_vs_rest(train_rows, plain.fit_rating_indexer(train_rows), 0.01),
        collect_as_dicts(scored_df),
    )
    assert scored_df.select("prediction").distinct().count() > 1


def test_stream_keeps_pinned_model_after_restart(spark, awkward, tmp_path, options):
    def make_constant_model_writer(label):
        model = WinnerModel(TrainingSettings("numeric"), {label: (0.0, 0.0, 0.0)})
        return partial(model.save, spark)

    model_dir = str(tmp_path / "model")
    for label in ("black", "white"):
        VersionedStore(spark, model_dir).add(make_constant_model_writer(label))
        write_table(tmp_path, "topic_messages", awkward["topic_messages"], label)
        scored_df = score.live_stream_score(
            spark, str(tmp_path), options, model=model_dir
        )
    labels = {
        (plain.is_plausible(row), row["predicted_label"])
        for row in collect_as_dicts(scored_df)
    }
    assert labels == {(True, "black"), (False, None)}


def test_probabilities_use_first_snapshot_per_game(
    spark, awkward, awkward_dir, chances
):
    documents = sorted(
        awkward["live_docs"], key=lambda doc: (doc["created_at"], doc["doc_id"])
    )
    first_snapshots = {
        doc["id"]: doc for doc in reversed(documents) if doc["id"] is not None
    }
    expected = [
        [game_id, doc["white_rating"], doc["black_rating"]]
        + (chances(doc).tolist() if plain.is_plausible(doc) else [None] * 3)
        for game_id, doc in first_snapshots.items()
    ]
    assert_same_rows(
        training.winner_probabilities(spark, awkward_dir), expected, tol=1e-6
    )


def test_live_index_rescore_matches_reference(spark, awkward, awkward_dir, examples):
    rescored_df = training.live_index_rescore(spark, awkward_dir)
    columns = ("doc_id", *RATINGS, "prediction")
    original_rows = [[doc[name] for name in columns] for doc in awkward["live_docs"]]
    assert_same_rows(
        rescored_df.select("doc_id", *RATINGS, "old_prediction"), original_rows
    )
    assert_predictions_match(
        plain.one_vs_rest(examples, plain.fit_rating_indexer(examples), 0),
        collect_as_dicts(rescored_df),
    )


def test_forest_generalizes_to_held_out_games(spark, given_dir, options):
    scored_df = training.winner_tree_model(spark, given_dir, options)
    games = collect_as_dicts(scored_df)
    baseline_labels = [
        "black" if g["black_rating"] > g["white_rating"] else "white" for g in games
    ]
    baseline_accuracy = fmean(
        label == game["outcome"] for label, game in zip(baseline_labels, games)
    )
    accuracy = fmean(game["predicted_label"] == game["outcome"] for game in games)
    assert accuracy >= baseline_accuracy - 0.04
    metrics = load_saved_model(options)["metrics"]
    assert metrics == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline_accuracy}
    )

    labels = [
        game["label"]
        for game in plain.clean(fetch_table_rows(given_dir, "training_games"))
    ]
    class_priors = np.array(
        [labels.count(outcome) / len(labels) for outcome in OUTCOMES]
    )
    y_true = np.array(
        [[game["outcome"] == outcome for outcome in OUTCOMES] for game in games]
    )
    y_prob = np.array(
        [[game[f"p_{outcome}"] for outcome in OUTCOMES] for game in games]
    )
    assert ((y_prob - y_true) ** 2).sum() < ((class_priors - y_true) ** 2).sum()

    reloaded_model = WinnerForest.load(spark, f"{options.target}/model/version=0")
    assert_same_rows(
        reloaded_model.predict(scored_df.select(scored_df.columns[:5])),
        scored_df.collect(),
    )


def test_forest_scores_every_plausible_game(spark, awkward, awkward_dir):
    rows = training.winner_tree_model(spark, awkward_dir).collect()
    games = filter(plain.is_plausible, get_latest_games(awkward["ended_docs"]))
    assert sorted(row.id for row in rows) == sorted(game["id"] for game in games)
    for row in rows:
        assert sum(row[-3:]) == pytest.approx(1) and min(row[-3:]) >= 0
        assert row[f"p_{row.predicted_label}"] == max(row[-3:])


def test_forest_raises_on_empty_training_set(spark, empty_dir):
    with pytest.raises(ValueError, match="no training game"):
        training.winner_tree_model(spark, empty_dir)


def test_cross_validation(spark, awkward_dir, options):
    examples_df = clean_examples(read_training(spark, awkward_dir))
    games = collect_as_dicts(
        examples_df.withColumn("fold", F.floor(F.rand(SEED) * validation.FOLDS))
    )

    def compute_accuracy(row, fold):
        train_games = [game for game in games if game["fold"] != fold]
        featurize = (
            plain.fit_rating_indexer(train_games)
            if row.encoding == "indexed"
            else plain.numbers
        )
        model = plain.one_vs_rest(train_games, featurize, row.penalty_pct / 100)
        return fmean(
            plain.predict_label(model, g) == g["label"]
            for g in games
            if g["fold"] == fold
        )

    rows = validation.winner_model_tuning(spark, awkward_dir, options).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 8
    for row in rows:
        assert row.training_rows == len(games)
        assert row.accuracy == pytest.approx(
            fmean(compute_accuracy(row, f) for f in range(3)), abs=0.005
        )
    best = max(
        rows, key=lambda row: (row.accuracy, row.penalty_pct, row.encoding == "indexed")
    )
    assert [row for row in rows if row.is_best] == [best]
    settings = load_saved_model(options)["settings"]
    assert (settings["encoding"], settings["penalty"]) == (
        best.encoding,
        best.penalty_pct / 100,
    )


def test_backtest_trains_only_on_prior_weeks(spark, awkward, awkward_dir):
    games_by_week = defaultdict(list)
    for game in filter(plain.is_plausible, get_latest_games(awkward["ended_docs"])):
        day = game["created_at"].date()
        games_by_week[day - timedelta(day.weekday())].append(add_outcome_label(game))
    expected = []
    for test_week in sorted(games_by_week)[1:]:
        train_games = [
            game
            for week in games_by_week
            if week < test_week
            for game in games_by_week[week]
        ]
        num_games, loss, num_correct = evaluate_model(
            plain.fit_multinomial(train_games), games_by_week[test_week]
        )
        expected.append(
            (test_week, len(train_games), num_games, loss, num_correct / num_games)
        )
    assert_same_rows(
        validation.winner_model_backtest(spark, awkward_dir), expected, tol=1e-6
    )


def test_calibration(spark, awkward, awkward_dir, chances):
    buckets = defaultdict(list)
    for game in filter(plain.is_plausible, get_latest_games(awkward["ended_docs"])):
        for outcome, probability in zip(OUTCOMES, chances(game).tolist()):
            buckets[outcome, int(probability * 20) * 5].append(
                (probability, game["outcome"] == outcome)
            )
    expected = [
        (*bucket, len(pairs), *map(fmean, zip(*pairs)))
        for bucket, pairs in buckets.items()
    ]
    assert_same_rows(
        validation.winner_calibration(spark, awkward_dir), expected, tol=1e-6
    )


def test_stream_accuracy_joins_first_prediction_to_latest_result(
    spark, awkward_dir, messages, chances
):
    keyed_messages = [message for message in messages if message["id"] is not None]
    live_messages = [
        m for m in keyed_messages if m["topic"] == "real_time" and plain.is_plausible(m)
    ]
    first_snapshots = {message["id"]: message for message in reversed(live_messages)}
    latest_results = {
        m["id"]: add_outcome_label(m)
        for m in keyed_messages
        if m["topic"] == "all_games"
    }
    games_by_day = defaultdict(list)
    for game_id in first_snapshots.keys() & latest_results.keys():
        games_by_day[latest_results[game_id]["sent_at"].date()].append(
            first_snapshots[game_id] | {"label": latest_results[game_id]["label"]}
        )
    expected = [
        (day, *evaluate_model(chances, games)) for day, games in games_by_day.items()
    ]
    assert_same_rows(
        learning.stream_prediction_accuracy(spark, awkward_dir), expected, tol=1e-6
    )


def test_each_model_version_trains_on_prior_days(
    spark, awkward_dir, messages, examples
):
    results = [m for m in messages if m["topic"] == "all_games" and m["id"] is not None]
    valid_results = filter(plain.is_plausible, results)
    ratings = {m["id"]: {name: m[name] for name in RATINGS} for m in valid_results}
    latest_results = {
        m["id"]: add_outcome_label(m) | ratings[m["id"]]
        for m in results
        if m["id"] in ratings
    }
    models = {learning.FIRST_VERSION: plain.fit_multinomial(examples)}
    trained_count = 0
    for day in sorted({game["sent_at"].date() for game in latest_results.values()}):
        prior_games = [
            game for game in latest_results.values() if game["sent_at"].date() < day
        ]
        if len(prior_games) - trained_count >= learning.MIN_NEW_GAMES:
            models[day], trained_count = plain.fit_multinomial(
                examples + prior_games
            ), len(prior_games)
    assert len(models) > 2
    expected = []
    for m in (message for message in messages if message["topic"] == "real_time"):
        version = max(day for day in models if day <= m["sent_at"].date())
        probabilities = (
            models[version](m).tolist() if plain.is_plausible(m) else [None] * 3
        )
        expected.append([m["message_id"], version, *probabilities])
    scored_df = learning.stream_model_refresh(spark, awkward_dir)
    actual_df = scored_df.select(
        "message_id", "model_version", *[f"p_{name}" for name in OUTCOMES]
    )
    assert_same_rows(actual_df, expected, tol=1e-6)


def make_rated_message(message_id, topic, day_offset, game_id, winner=None):
    sent_at = TOPIC_START + timedelta(days=day_offset, seconds=message_id)
    ratings = dict.fromkeys(RATINGS, 1500)
    return make_message(
        message_id, topic, sent_at, id=game_id, winner=winner, **ratings
    )


def make_equal_rating_games(*winners, **fields):
    return [
        dict.fromkeys(RATINGS, "1500") | fields | {"winner": winner}
        for winner in winners
    ]


def test_model_version_includes_corrections_and_is_immutable_once_fitted(
    spark, tmp_path, options
):
    def ingest_and_get_p_white(part_name, *messages):
        write_table(tmp_path, "topic_messages", messages, part_name)
        scored_df = learning.stream_model_refresh(
            spark, str(tmp_path), options, min_new_games=1
        )
        return [row.p_white for row in scored_df.orderBy("message_id").collect()]

    write_table(tmp_path, "training_games", make_equal_rating_games(*OUTCOMES))
    first_batch = [
        make_rated_message(1, "all_games", 0, "a", "black"),
        make_rated_message(2, "real_time", 1, "b"),
    ]
    assert ingest_and_get_p_white("first", *first_batch) == pytest.approx([1 / 3])

    # The training data is already aggregated, so corrupt it to verify it is never read again.
    (tmp_path / "training_games.parquet").write_text("spoilt for the test")
    second_batch = [
        make_rated_message(3, "all_games", 0, "a", "white"),
        make_rated_message(4, "all_games", 1, "b", "black"),
    ]
    second_batch.append(make_rated_message(5, "real_time", 1, "c"))
    assert ingest_and_get_p_white("second", *second_batch) == pytest.approx(
        [1 / 3, 2 / 4]
    )
    third_batch = [
        make_rated_message(6, "all_games", 0, "late", "black"),
        make_rated_message(7, "real_time", 1, "c"),
    ]
    assert ingest_and_get_p_white("third", *third_batch) == pytest.approx(
        [1 / 3, 2 / 4, 2 / 4]
    )


def test_retraining_does_not_block_scoring(spark, tmp_path, options, monkeypatch):
    original_fit = learning.DailyModelStore.fit
    fit_started = Event()
    fit_released = Event()

    def blocking_fit(store, day, counts_df):
        if day != learning.FIRST_VERSION:
            fit_started.set()
            fit_released.wait()
        original_fit(store, day, counts_df)

    def wait_for_output(path):
        deadline = time.monotonic() + 300
        while not Path(options.target, path).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    def send_snapshot(message_id):
        write_table(
            tmp_path,
            "topic_messages",
            [make_rated_message(message_id, "real_time", 1, "c")],
            "_hidden",
        )
        table_dir = tmp_path / "topic_messages.parquet"
        (table_dir / "_hidden.parquet").rename(table_dir / f"{message_id}.parquet")
        wait_for_output(f"score/forecasts/batch={message_id}")

    monkeypatch.setattr(learning.DailyModelStore, "fit", blocking_fit)
    write_table(tmp_path, "training_games", make_equal_rating_games(*OUTCOMES))
    results = [
        make_rated_message(-2, "all_games", 0, "a"),
        make_rated_message(-1, "all_games", 1, "b"),
    ]
    write_table(tmp_path, "topic_messages", results, "results")
    session = spark.newSession()
    interval_options = replace(options, every="200 milliseconds")
    second_day = results[1]["sent_at"].date()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            learning.stream_model_refresh,
            session,
            str(tmp_path),
            interval_options,
            None,
            1,
        )
        try:
            assert fit_started.wait(300)
            wait_for_output("score/forecasts/batch=0")
            send_snapshot(1)
            fit_released.set()
            wait_for_output(f"models/day={second_day}")
            send_snapshot(2)
        finally:
            fit_released.set()
            for query in session.streams.active:
                query.stop()
    scored_df = spark.read.parquet(f"{options.target}/score/forecasts")
    versions_df = scored_df.select("message_id", "model_version")
    assert_same_rows(versions_df, [(1, learning.FIRST_VERSION), (2, second_day)])


def test_zero_probability_outcome_has_infinite_log_loss_until_corrected(
    spark, tmp_path, options
):
    def ingest_and_get_log_loss(part_name, *messages):
        write_table(tmp_path, "topic_messages", messages, part_name)
        return (
            learning.stream_prediction_accuracy(spark, str(tmp_path), options)
            .first()
            .log_loss
        )

    write_table(tmp_path, "training_games", make_equal_rating_games("white", "black"))
    draw_messages = [
        make_rated_message(1, "real_time", 0, "a"),
        make_rated_message(2, "all_games", 0, "a"),
    ]
    assert ingest_and_get_log_loss("first", *draw_messages) == math.inf
    correction = make_rated_message(3, "all_games", 0, "a", "white")
    assert ingest_and_get_log_loss("second", correction) == pytest.approx(math.log(2))


def test_forest_uses_every_speed_category(spark, tmp_path):
    winner_by_speed = {f"speed{i}": OUTCOMES[i % 3] for i in range(12)}
    games = [
        game
        for speed, winner in winner_by_speed.items()
        for game in make_equal_rating_games(winner, speed=speed)
    ]
    write_table(tmp_path, "training_games", games * 40)
    examples_df = clean_examples(read_training(spark, str(tmp_path)))
    scored_df = WinnerForest.fit(aggregate_examples(examples_df, "speed")).predict(
        examples_df
    )
    assert_same_rows(
        scored_df.select("speed", "predicted_label").distinct(), winner_by_speed.items()
    )

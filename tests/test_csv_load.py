"""Test loading of small and large CSV files against Python's csv.reader."""

import csv
import re
from collections import defaultdict
from statistics import median

import pytest

from boardwatch.plans import training_data
from boardwatch.schemas import RATINGS
from boardwatch.sources.training import read_training_csv
from tests import plain_models
from tests.awkward import write_table
from tests.compare import assert_same_rows, fetch_table_rows


def reference_csv_rows(file):
    lines = re.split("\r?\n", (file["content"] or "").removeprefix("\ufeff"))
    records = (next(csv.reader([line], strict=True)) for line in lines if line)
    header = next(records, [])
    for row_number, fields in enumerate(records, 1):
        first_by_name = dict(reversed(list(zip(header, fields))))
        values = [
            first_by_name.get(name) or None for name in training_data.LOADED_COLUMNS
        ]
        yield file["file_id"], row_number, *values, len(fields) == len(header)


@pytest.mark.parametrize("folder", ["given_dir", "awkward_dir"])
def test_parses_each_file_with_its_own_header(spark, request, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    files = fetch_table_rows(data_dir, "training_files")
    sizes = [len(file["content"]) for file in files if file["content"]]
    monkeypatch.setattr(training_data, "LARGE_FILE_BYTES", median(sizes))
    expected = [row for file in files for row in reference_csv_rows(file)]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(training_data.training_csv_load(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert_same_rows(training_data.training_csv_load(spark, empty_dir), [])


def test_large_file_is_split_across_partitions(spark, tmp_path):
    games = [(f'game "{i}", too', "1500", "white") for i in range(5_000)]
    with open(tmp_path / "games.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "white_rating", "winner"), *games])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    games_df = read_training_csv(session, file.name)
    assert games_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(games_df, games)


@pytest.mark.parametrize("folder", ["given_dir", "awkward_dir", "empty_dir"])
def test_merge_deduplicates_games_and_quarantines_conflicts(
    spark, request, options, folder
):
    data_dir = request.getfixturevalue(folder)
    csv_rows = [
        row
        for file in fetch_table_rows(data_dir, "training_files")
        for row in reference_csv_rows(file)
    ]
    candidates = [
        dict(zip(training_data.LOADED_COLUMNS, row[2:])) for row in csv_rows if row[-1]
    ]
    n_malformed = len(csv_rows) - len(candidates)
    candidates += fetch_table_rows(data_dir, "training_games")
    candidates += fetch_table_rows(data_dir, "{{training_csv_export}}")
    rows_by_id = defaultdict(list)
    for game in plain_models.clean(candidates):
        ratings = [str(int(game[name])) for name in RATINGS]
        rows_by_id[game["id"] or None].append((*ratings, game["label"]))
    expected = [(None, *values, 1) for values in rows_by_id.pop(None, [])]
    expected += [
        (game_id, *rows[0], len(rows))
        for game_id, rows in rows_by_id.items()
        if len(set(rows)) == 1
    ]

    assert_same_rows(
        training_data.training_set_merge(spark, data_dir, options), expected
    )
    n_quarantined = len(candidates) + n_malformed - sum(row[-1] for row in expected)
    assert spark.read.parquet(f"{options.target}/quarantine").count() == n_quarantined


def test_ids_with_special_characters_round_trip_through_merged_csv(
    spark, tmp_path, options
):
    ids = [" a ", "#b", '"', 'c,"d"\\', "\ufeffé", "id", " ", "\x00e\u2028"]
    ratings = {"white_rating": "0987", "black_rating": "1"}
    games = [ratings | {"id": game_id} for game_id in [*ids, "two\nlines", "disputed"]]
    write_table(tmp_path, "training_games", [*games, games[-1] | {"winner": "white"}])
    for name in ("training_files", "ended_docs"):
        write_table(tmp_path, name, [])
    for _ in range(2):
        merged_df = training_data.training_set_merge(spark, str(tmp_path), options)
    assert_same_rows(merged_df, [(game_id, "987", "1", "draw", 1) for game_id in ids])
    quarantine_df = spark.read.parquet(f"{options.target}/quarantine").select(
        "id", "reason"
    )
    assert_same_rows(
        quarantine_df, [("two\nlines", "bad_id"), *[("disputed", "disagreeing")] * 2]
    )

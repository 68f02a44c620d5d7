"""Test the output and shuffle behavior of `live_game_prior_form`. All games are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from boardwatch.operators import timeline
from boardwatch.plans.players import live_game_prior_form
from tests.awkward import write_table
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    get_shuffled_columns,
)

FIELDS = ("doc_id", "created_at", "id", "white", "black", "winner")


def make_timestamp(minutes):
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def write_indices(folder, ended_rows, live_rows):
    for table_name, rows in (("ended_docs", ended_rows), ("live_docs", live_rows)):
        write_table(folder, table_name, [dict(zip(FIELDS, row)) for row in rows])
    return str(folder)


def test_player_rows_are_shuffled_once_without_derived_columns(
    spark, awkward_dir, monkeypatch
):
    # Disable checkpointing so the whole job appears in a single query plan.
    monkeypatch.setattr(timeline, "cut_lineage", lambda df: df)
    game_shuffle, player_shuffle, *index_shuffles = get_shuffled_columns(
        live_game_prior_form(spark, awkward_dir)
    )
    assert len(index_shuffles) == 2
    assert set(player_shuffle) == {"player", "created_at", "scored", "id", "is_white"}
    assert len(game_shuffle) == 7


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_handles_timestamp_ties_duplicates_and_nulls(request, tmp_path, session):
    ended_rows = [
        (1, make_timestamp(1), "a", "ann", "bob", "black"),
        (2, make_timestamp(2), "a", "ann", "bob", "white"),
        (2, make_timestamp(2), "a", "ann", "bob", "white"),
        (3, make_timestamp(2), "b", "ann", "ann", "black"),
        (4, make_timestamp(2), "c", None, "ann", "White"),
        (5, make_timestamp(2), None, "ann", "bob", "white"),
        (6, None, "d", "", None, None),
    ]
    live_rows = [
        (1, make_timestamp(2), "tied", "ann", "bob"),
        (2, make_timestamp(3), "later", "ann", "bob"),
        (2, make_timestamp(3), "later", "ann", "bob"),
        (3, make_timestamp(3), "later", "bob", "ann"),
        (4, make_timestamp(3), "alone", "ann", "ann"),
        (5, make_timestamp(3), "nameless", None, ""),
        (6, None, "untimed", "", None),
        (7, make_timestamp(3), None, "ann", "bob"),
    ]
    ann_form = (4, 2.5, make_timestamp(2))
    bob_form = (1, 0.0, make_timestamp(2))
    empty_form = (0, 0.0, None)
    expected = [
        ("tied", make_timestamp(2), "ann", "bob", *empty_form, *empty_form),
        ("later", make_timestamp(3), "ann", "bob", *ann_form, *bob_form),
        ("alone", make_timestamp(3), "ann", "ann", *ann_form, *ann_form),
        ("nameless", make_timestamp(3), None, "", *empty_form, 1, 0.5, None),
        ("untimed", None, "", None, *empty_form, *empty_form),
    ]
    data_dir = write_indices(tmp_path, ended_rows, live_rows)
    assert_same_rows(
        live_game_prior_form(request.getfixturevalue(session), data_dir), expected
    )


def test_hot_key_with_tied_timestamps_is_split_across_partitions(
    strained, tmp_path, monkeypatch
):
    checkpoints = []
    original_cut_lineage = timeline.cut_lineage

    def capture_checkpoint(df):
        checkpoints.append(original_cut_lineage(df))
        return checkpoints[-1]

    monkeypatch.setattr(timeline, "cut_lineage", capture_checkpoint)
    ended_rows = [
        (n, make_timestamp(1), f"game{n}", "ann", f"guest{n}", "white")
        for n in range(600)
    ]
    live_rows = [
        (n, make_timestamp(n % 3), f"game{n}", "ann", f"guest{n}") for n in range(600)
    ]
    data_dir = write_indices(tmp_path, ended_rows, live_rows)
    form_df = live_game_prior_form(strained, data_dir)
    assert_matches_statement(form_df, "live_game_prior_form", data_dir)
    partition_counts_df = (
        checkpoints[-1].filter("player = 'ann'").groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 400

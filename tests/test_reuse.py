"""Test that shared intermediate results are computed only once. All games are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from boardwatch.operators.joins import lookup
from boardwatch.schemas import BOOLEAN
from boardwatch.streaming import collect
from tests.awkward import make_export, make_poll, write_table
from tests.compare import assert_same_rows


def make_timestamp(minutes):
    return datetime(2024, 4, 18) + timedelta(minutes=minutes)


@pytest.fixture
def feed_dir(tmp_path):
    exports = [
        *[make_export(1, make_timestamp(2), "seen")] * 2,
        *[make_export(2, make_timestamp(2), "unseen")] * 2,
        make_export(3, make_timestamp(3), "seen", status="cheat"),
        make_export(4, make_timestamp(3), None),
        make_export(5, make_timestamp(1), "seen", players=None),
        make_export(6, make_timestamp(1), "seen", status=None),
    ]
    polls = [
        make_poll(1, make_timestamp(1), "seen", "seen", None),
        make_poll(2, make_timestamp(1)),
        make_poll(3, make_timestamp(1)) | {"body": None},
    ]
    write_table(tmp_path, "game_exports", exports, "first")
    write_table(tmp_path, "feed_polls", polls, "first")
    return tmp_path


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_export_join_is_computed_once(request, feed_dir, options, monkeypatch, session):
    spark = request.getfixturevalue(session)
    joined_row_count = spark.sparkContext.accumulator(0)
    count_udf = F.udf(
        lambda: joined_row_count.add(1) or True, BOOLEAN
    ).asNondeterministic()
    monkeypatch.setattr(
        collect, "lookup", lambda *args: lookup(*args).filter(count_udf())
    )
    collect.ended_game_collect(spark, str(feed_dir), options)
    assert joined_row_count.value == 5


def test_first_batch_skips_day_partition_lookup(spark, feed_dir, options, monkeypatch):
    calls = []
    monkeypatch.setattr(
        collect, "days_of", lambda games_df: calls.append(games_df) or set()
    )
    assert collect.ended_game_collect(spark, str(feed_dir), options).count() == 1
    assert not calls


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_routes_duplicate_and_incomplete_exports(request, feed_dir, options, session):
    collector = collect.EndedCollector(request.getfixturevalue(session), options)
    assert_same_rows(
        collector.run(str(feed_dir)).select("id", "export_id"), [("seen", 1)]
    )
    expected_pending = [("seen", None), ("unseen", 2), ("unseen", 2)]
    assert_same_rows(
        collector.waiting.read().select("id", "export_id"), expected_pending
    )

    write_table(
        feed_dir,
        "feed_polls",
        [make_poll(4, make_timestamp(0), "seen", "unseen")],
        "late",
    )
    emitted_df = collector.run(str(feed_dir)).select("id", "export_id")
    assert_same_rows(emitted_df, [("seen", 1), ("unseen", 2)])
    quarantined_df = collector.quarantine.read().select("export_id", "missing")
    assert_same_rows(quarantined_df, [(4, "id"), (5, "players.white.user.name")])

"""Test game lifecycle output and shuffle behavior. All game data is synthetic."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from boardwatch.plans.airtime import _deduplicate_snapshots, game_lifecycle
from boardwatch.sources.tables import read_table
from tests.awkward import write_table
from tests.compare import assert_same_rows, get_physical_plan, get_shuffled_columns


def make_timestamp(minutes, microseconds=0):
    """Return a timestamp offset from midnight on the day DST starts in the session time zone."""
    return datetime(2024, 3, 10) + timedelta(minutes=minutes, microseconds=microseconds)


def write_index(folder, index_name, times_by_game):
    rows = [
        {"id": game_id, "created_at": ts}
        for game_id in times_by_game
        for ts in times_by_game[game_id]
    ]
    write_table(
        folder,
        index_name,
        [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)],
    )


def test_plan_has_two_shuffles_and_no_join(spark, awkward_dir):
    games_df = game_lifecycle(spark, awkward_dir)
    assert get_shuffled_columns(games_df)[1:] == [["id", "created_at"]]
    assert "Join" not in get_physical_plan(games_df)


def test_handles_duplicates_nulls_and_hour_boundaries(spark, tmp_path):
    long_game = [
        make_timestamp(0, -1),
        make_timestamp(0),
        make_timestamp(0, 1),
        make_timestamp(60),
        make_timestamp(150),
        make_timestamp(210),
        make_timestamp(1440),
    ]
    live_times = {
        "long": long_game * 2,
        "mixed": [None, make_timestamp(5), None],
        "untimed": [None] * 2,
    }
    ended_times = {
        "long": [make_timestamp(9), make_timestamp(1), make_timestamp(1)],
        "untimed": [None],
        "Long": [make_timestamp(2), None],
    }
    write_index(tmp_path, "live_docs", live_times | {None: [make_timestamp(1)]})
    write_index(tmp_path, "ended_docs", ended_times | {None: [make_timestamp(1)]})
    expected = [
        (
            "long",
            "complete",
            7,
            make_timestamp(0, -1),
            make_timestamp(1440),
            3,
            make_timestamp(1),
            60.000001,
        ),
        ("mixed", "no_result", 2, make_timestamp(5), make_timestamp(5), 0, None, None),
        ("untimed", "complete", 1, None, None, 1, None, None),
        ("Long", "never_live", 0, None, None, 2, make_timestamp(2), None),
    ]
    assert_same_rows(game_lifecycle(spark, str(tmp_path)), expected)


def test_skewed_game_is_distributed_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_index(
        tmp_path,
        "live_docs",
        {"endless": [make_timestamp(5 * n) for n in range(3000)] * 2},
    )
    deduped_df = _deduplicate_snapshots(read_table(session, str(tmp_path), "live_docs"))
    partition_sizes = [
        row["count"]
        for row in deduped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600

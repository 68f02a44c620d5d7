"""Test that batches skip old date partitions and that output tables are readable as plain Parquet."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from boardwatch.catalog import JOBS
from boardwatch.options import RunOptions
from tests.awkward import make_export, make_message, make_poll, write_table
from tests.compare import STATEMENTS, assert_matches_statement, assert_same_rows

pytestmark = pytest.mark.slow

DAYS = 8

# The table that directly stores each job's result, or None if there is no such table.
RESULT_TABLES = {
    "stream_player_sessions": "sessions",
    "stream_stale_games": "alerts",
    "stream_live_result_join": "matches",
    "stream_prediction_accuracy": None,
    "stream_activity_windows": "windows",
    "ended_game_collect": None,
    "ended_games_upsert": "games",
    "daily_panel_counts_merge": "daily_counts",
}


def deliver(folder: Path, part_name: str, days: range) -> None:
    """Write a batch in which one player starts a game every 20 minutes; every third has no result."""
    tables = {
        name: []
        for name in ("topic_messages", "feed_polls", "game_exports", "ended_docs")
    }
    for i in range(72 * days.start, 72 * days.stop):
        started_at = datetime(2024, 4, 1) + timedelta(minutes=20 * i)
        ended_at = started_at + timedelta(minutes=9)
        game_id = f"game{i}"
        fields = {
            "id": game_id,
            "white": "tireless",
            "white_rating": 1500,
            "black_rating": 1400,
        }
        tables["topic_messages"].append(
            make_message(2 * i, "real_time", started_at, **fields)
        )
        tables["feed_polls"].append(make_poll(i, started_at, game_id))
        if i % 3:
            tables["topic_messages"].append(
                make_message(2 * i + 1, "all_games", ended_at, **fields)
            )
            tables["game_exports"].append(make_export(i, ended_at, game_id))
            tables["ended_docs"].append({"doc_id": i, "created_at": ended_at})
    for name, rows in tables.items():
        write_table(folder, name, rows, part_name)


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_batch_does_not_read_or_write_old_partitions(
    spark, awkward, tmp_path, concurrently, name
):
    def check_job(name):
        data_dir = tmp_path / name
        options = RunOptions(target=str(tmp_path / name / "target"))
        deliver(data_dir, "history", range(DAYS))
        write_table(data_dir, "training_games", awkward["training_games"])
        JOBS[name](spark, str(data_dir), options)

        old_files = Path(options.target).glob("*/day=2024-04-0[1-6]/*.parquet")
        backups = {file: file.read_bytes() for file in old_files}
        for file in backups:
            file.write_text("spoilt for the test, so that any read of it fails")
        deliver(data_dir, "today", range(DAYS, DAYS + 1))
        JOBS[name](spark, str(data_dir), options)
        assert len(backups) >= 6 and all(file.exists() for file in backups)
        for file, content in backups.items():
            file.write_bytes(content)

        result_df = JOBS[name](spark, str(data_dir), options)
        if name in STATEMENTS:
            assert_matches_statement(result_df, name, str(data_dir))
        else:
            assert_same_rows(result_df, JOBS[name](spark, str(data_dir)).collect())
        if table := RESULT_TABLES[name]:
            stored_df = spark.read.parquet(f"{options.target}/{table}")
            assert_same_rows(stored_df.select(result_df.columns), result_df.collect())

    concurrently(check_job)

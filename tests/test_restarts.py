"""Test that streaming results are unaffected by input batching, restarts and write failures."""

import os
import random
import time
from bisect import bisect_left
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from boardwatch.catalog import JOBS
from boardwatch.folders import AtomicFolder
from boardwatch.options import RunOptions
from tests.awkward import INDEX_START, delete_last_commits, write_table
from tests.compare import STATEMENTS, assert_matches_statement, assert_same_rows

pytestmark = pytest.mark.slow

# Streaming source tables by job, for jobs whose output must match a single run over all rows.
APPEND_JOB_INPUTS = {
    "live_feed_collect": ["feed_polls"],
    "route_intake_to_topics": ["intake_events"],
    "ended_stream_ingest": ["topic_messages"],
    "live_stream_score": ["topic_messages"],
    "topic_dead_letters": ["topic_messages"],
    "broker_to_search_index": ["intake_events"],
}
MERGE_JOB_INPUTS = {
    "feed_to_dashboard": ["feed_polls", "game_exports"],
    "ended_game_collect": ["feed_polls", "game_exports"],
    "daily_panel_counts_merge": ["ended_docs"],
    "stream_dashboard": ["ended_docs", "live_docs"],
    **dict.fromkeys(
        [
            "stream_ended_once_expiring",
            "stream_player_sessions",
            "stream_stale_games",
            "stream_live_result_join",
            "stream_prediction_accuracy",
            "stream_activity_windows",
            "stream_live_head_to_head",
            "ended_games_upsert",
            "live_board_upsert",
            "stream_ended_once",
            "stream_top_terms",
            "stream_rating_histograms",
        ],
        ["topic_messages"],
    ),
}
STREAMING_JOB_INPUTS = MERGE_JOB_INPUTS | APPEND_JOB_INPUTS


class IncrementalSource:
    """An input directory that receives a job's streaming tables one part file at a time."""

    def __init__(
        self, folder: Path, tables: dict[str, list[dict]], job_name: str, parts: int
    ):
        self.data = folder / "data"
        self.data.mkdir(parents=True)
        self.options = RunOptions(target=str(folder / "target"))
        self._job = job_name
        self._began = time.time()
        self._parts = {
            name: self._cut(tables[name], parts)
            for name in STREAMING_JOB_INPUTS[job_name]
        }
        for name in tables.keys() - self._parts.keys():
            write_table(self.data, name, tables[name])

    def deliver(self, part: int) -> None:
        for name, parts in self._parts.items():
            write_table(self.data, name, parts[part], f"part{part}")
            # The file source orders files by modification time, so set it explicitly to avoid ties.
            os.utime(
                self.data / f"{name}.parquet/part{part}.parquet",
                (self._began + part,) * 2,
            )

    def run(self, spark, **overrides):
        return JOBS[self._job](
            spark, str(self.data), replace(self.options, **overrides)
        )

    def _cut(self, rows: list[dict], parts: int) -> list[list[dict]]:
        """Split rows randomly, or in order if the job emits first arrivals and cannot retract them."""
        if "game_exports" in STREAMING_JOB_INPUTS[self._job]:
            boundaries = [
                INDEX_START + timedelta(hours=5) * n / parts for n in range(1, parts)
            ]
            part_ids = [
                bisect_left(boundaries, r.get("polled_at") or r["exported_at"])
                for r in rows
            ]
        elif "once" in self._job:
            part_ids = [i * parts // len(rows) for i in range(len(rows))]
        else:
            part_ids = random.Random(3).choices(range(parts), k=len(rows))
        return [
            [row for row, part_id in zip(rows, part_ids) if part_id == part]
            for part in range(parts)
        ]


def assert_matches_single_run(spark, actual_df, job_name, full_data_dir):
    if job_name in STATEMENTS:
        assert_matches_statement(actual_df, job_name, full_data_dir)
        return
    expected_df = JOBS[job_name](spark, full_data_dir)
    if job_name == "broker_to_search_index":
        # The broker assigns message IDs in arrival order, so only check that they are unique.
        assert actual_df.select("message_id").distinct().count() == expected_df.count()
        actual_df = actual_df.drop("message_id")
        expected_df = expected_df.drop("message_id")
    assert_same_rows(actual_df, expected_df.collect(), tol=1e-6)


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_restarts_and_batch_replay_match_single_run(
    spark, awkward, awkward_dir, tmp_path, concurrently, name
):
    def check(name):
        source = IncrementalSource(tmp_path / name, awkward, name, parts=4)
        source.deliver(0)
        source.run(spark)
        source.deliver(1)
        source.run(spark)
        delete_last_commits(source.options.target)
        source.deliver(2)
        source.deliver(3)
        source.run(spark, files_per_batch=None if "once" in name else 1)
        assert_matches_single_run(spark, source.run(spark), name, awkward_dir)

    concurrently(check)


class PowerCut(Exception):
    pass


@pytest.fixture(scope="module")
def cuts():
    """Fail each write under an `unlucky` directory once, just before it is committed."""
    original_create = AtomicFolder.create
    failed_paths = set()

    def create_or_fail(folder, name, write):
        def write_then_fail(path):
            write(path)
            if "unlucky" in folder.path and folder.child(name) not in failed_paths:
                failed_paths.add(folder.child(name))
                raise PowerCut

        return original_create(folder, name, write_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AtomicFolder, "create", create_or_fail)
        yield failed_paths


@pytest.mark.parametrize("name", MERGE_JOB_INPUTS)
def test_recovers_from_failure_at_every_write(
    spark, awkward, awkward_dir, tmp_path, cuts, concurrently, name
):
    def retry_until_success(source):
        while True:
            try:
                return source.run(spark)
            except (PowerCut, StreamingQueryException) as exc:
                assert isinstance(exc, PowerCut) or "PowerCut" in str(exc)

    def check(name):
        source = IncrementalSource(tmp_path / "unlucky" / name, awkward, name, parts=2)
        source.deliver(0)
        retry_until_success(source)
        source.deliver(1)
        assert_matches_single_run(spark, retry_until_success(source), name, awkward_dir)
        assert any(path.startswith(source.options.target) for path in cuts.copy())

    concurrently(check)

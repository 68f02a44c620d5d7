"""End-to-end tests from raw files to the dashboard. All games and malformed lines are synthetic."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardwatch.options import RunOptions
from boardwatch.plans.dashboard import dashboard_refresh
from boardwatch.schemas import TOPICS
from boardwatch.sources.tables import read_table
from boardwatch.streaming.collect import ended_game_collect
from boardwatch.streaming.flow import (
    StreamingPipeline,
    broker_to_search_index,
    feed_to_dashboard,
)
from boardwatch.streaming.ingest import topic_replay_since
from boardwatch.streaming.job import LandingLoader
from boardwatch.streaming.panels import Dashboard
from boardwatch.streaming.route import route_intake_to_topics
from tests.awkward import delete_last_commits, write_table
from tests.compare import assert_same_rows, fetch_decoded_messages, fetch_table_rows

pytestmark = pytest.mark.slow

START = datetime(2024, 3, 10, 2)
# Two loaders, two collectors, the router, its two consumers and the dashboard.
STAGES = 8


class LandingDirectory:
    """A landing directory to which files are written atomically."""

    def __init__(self, folder):
        self.folder = folder
        for table in ("feed_polls", "game_exports", "intake_events"):
            (folder / table).mkdir(parents=True)

    def drop(self, subdir, minute, *lines):
        staging_path = self.folder / subdir / f".{minute}"
        staging_path.parent.mkdir(exist_ok=True)
        staging_path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        mtime = (START.replace(tzinfo=UTC) + timedelta(minutes=minute)).timestamp()
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(staging_path.with_name(f"{minute}.ndjson"))

    def drop_games(self):
        self.drop("feed_polls/channel=blitz", 1, game("a"), '{"id": "cut', game("b"))
        self.drop("feed_polls/channel=rapid", 2, game("a"))
        result = {"status": "mate", "winner": "white", "opening": {"name": "Réti"}}
        self.drop(
            "game_exports",
            3,
            game("a", **result),
            game("b"),
            game("unseen", **result),
            "[",
        )


def game(game_id, **changes):
    players = {
        "white": {"user": {"name": "Zoë"}, "rating": 1500},
        "black": {"user": {"name": "ann"}, "rating": 1400},
    }
    payload = {"id": game_id, "speed": "blitz", "status": "started", "players": players}
    return json.dumps(payload | changes, ensure_ascii=False)


EXPECTED_PANEL_ROWS = {
    ("openings", "Réti", 1),
    ("winners", "white", 1),
    ("white_rating", "1500", 4),
    ("black_rating", "1400", 4),
}


@pytest.fixture
def landing(tmp_path):
    return LandingDirectory(tmp_path / "landing")


@pytest.fixture
def from_landing(options, landing):
    return replace(options, landing=str(landing.folder))


def test_ingests_raw_files_into_indices_readable_by_reports(
    spark, awkward_dir, landing, from_landing
):
    landing.drop_games()
    panels_df = feed_to_dashboard(spark, awkward_dir, from_landing)
    assert_same_rows(panels_df.select("panel", "bucket", "cnt"), EXPECTED_PANEL_ROWS)
    assert_same_rows(dashboard_refresh(spark, from_landing.target), panels_df.collect())

    live_docs = (
        read_table(spark, from_landing.target, "live_docs").orderBy("doc_id").collect()
    )
    assert [(doc.created_at - START).seconds for doc in live_docs] == [60, 60, 120]
    assert len({doc.doc_id for doc in live_docs}) == 3 and None not in {
        doc.prediction for doc in live_docs
    }


def test_running_pipeline_ingests_new_files(spark, awkward_dir, landing, from_landing):
    session = spark.newSession()
    dashboard = Dashboard(spark, from_landing.for_stage("dashboard"))
    interval_options = replace(from_landing, every="1 second")

    def get_panel_rows():
        return set(
            map(tuple, dashboard.result().select("panel", "bucket", "cnt").collect())
        )

    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert not pipeline_future.done(), pipeline_future.result()
            assert time.monotonic() < deadline
            time.sleep(1)

    with ThreadPoolExecutor(1) as pool:
        pipeline_future = pool.submit(
            feed_to_dashboard, session, awkward_dir, interval_options
        )
        try:
            wait_until(lambda: len(session.streams.active) == STAGES)
            assert get_panel_rows() == set()
            landing.drop_games()
            wait_until(lambda: get_panel_rows() == EXPECTED_PANEL_ROWS)
        finally:
            for query in session.streams.active:
                query.stop()


def test_intake_lines_are_routed_unchanged(spark, landing, from_landing):
    ended_event = '{"type": "ended"}'
    landing.drop("intake_events", 0, ended_event, ended_event, "not json")
    routed_df = route_intake_to_topics(spark, "", from_landing).drop("intake_id")
    assert_same_rows(
        routed_df,
        [(START, "all_games", ended_event)] * 2 + [(START, "real_time", "not json")],
    )


def test_consumer_with_start_time_receives_late_polls(
    spark, tmp_path, landing, from_landing
):
    consumer_options = RunOptions(
        target=str(tmp_path / "replay"), topics=f"{from_landing.target}/topics"
    )
    consumer_options = replace(
        consumer_options, start=str(START + timedelta(minutes=59))
    )
    for minutes in ([60], [55, 65]):
        for minute in minutes:
            games = [game(f"{minute}-{i}") for i in range(5)]
            landing.drop("feed_polls/channel=blitz", minute, *games)
        with StreamingPipeline(spark, "", from_landing) as pipeline:
            pipeline.collect_and_route()
        messages = (
            topic_replay_since(spark, "", consumer_options)
            .orderBy("message_id")
            .collect()
        )
    assert [row.id[:2] for row in messages] == ["60"] * 5 + ["55"] * 5 + ["65"] * 5


def test_later_corrections_in_same_file_are_not_emitted(spark, landing, from_landing):
    game_ids = [f"game{i}" for i in range(100)]
    landing.drop("feed_polls/channel=blitz", 1, *map(game, game_ids))
    results = [
        game(game_id, status=status)
        for status in ("mate", "cheat")
        for game_id in game_ids
    ]
    landing.drop("game_exports", 2, *results)
    emitted_df = ended_game_collect(spark, "", from_landing).select("id", "status")
    assert_same_rows(emitted_df, [(game_id, "mate") for game_id in game_ids])


def test_line_ids_increase_monotonically_across_file_splits(
    spark, landing, from_landing
):
    session, num_lines = spark.newSession(), 500_000
    session.conf.set("spark.sql.files.maxPartitionBytes", "600k")
    landing.drop("intake_events", 0, *map(str, range(num_lines)))
    loader = LandingLoader(session, from_landing, "intake_events")
    loader.start(loader.files()).awaitTermination()
    delete_last_commits(from_landing.checkpoint)
    landing.drop("intake_events", -5, str(num_lines))
    loader.start(loader.files()).awaitTermination()
    columns = loader.result().toArrow().sort_by("intake_id").to_pydict()
    assert len(set(columns["intake_id"])) == num_lines + 1
    assert list(map(int, columns["payload"])) == list(range(num_lines + 1))


def test_events_and_backlog_messages_are_indexed_exactly_once(
    spark, awkward, awkward_dir, tmp_path
):
    backlog = [
        message for message in awkward["topic_messages"] if message["topic"] in TOPICS
    ]
    events = fetch_table_rows(awkward_dir, "{{route_intake_to_topics}}")
    topic_log = backlog + sorted(events, key=lambda event: event["intake_id"])
    write_table(
        tmp_path,
        "topic_messages",
        [m | {"message_id": n} for n, m in enumerate(topic_log)],
    )
    unindexed_fields = dict.fromkeys(["rated", "status", "opening_name", "winner"])
    overrides_by_topic = {
        "all_games": {"index_name": "ended_docs"},
        "real_time": {"index_name": "live_docs", **unindexed_fields},
    }
    expected = [
        m | overrides_by_topic[m["topic"]]
        for m in fetch_decoded_messages(str(tmp_path))
    ]

    docs_df = broker_to_search_index(spark, awkward_dir)
    message_rank = F.dense_rank().over(Window.orderBy("message_id")) - 1
    games_df = docs_df.drop("prediction", "predicted_label").withColumn(
        "message_id", message_rank
    )
    assert_same_rows(
        games_df, [[doc[name] for name in games_df.columns] for doc in expected]
    )
    scored_df = docs_df.selectExpr("index_name", "prediction IS NOT NULL").distinct()
    assert_same_rows(scored_df, [("ended_docs", False), ("live_docs", True)])

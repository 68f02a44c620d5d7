"""Tests for job side outputs and optional job parameters."""

import json
from datetime import timedelta
from pathlib import Path

from boardwatch.plans import (
    dashboard,
    exports,
    indices,
    saved_panels,
    training,
    training_data,
)
from boardwatch.streaming.collect import EndedCollector, LiveCollector
from boardwatch.streaming.route import DeadLetterRouter
from boardwatch.streaming.upserts import EndedGameUpserter
from tests.awkward import write_table
from tests.compare import (
    STATEMENTS,
    assert_matches_statement,
    assert_same_rows,
    fetch_decoded_messages,
    fetch_sql_rows,
)


def json_lines(folder):
    texts = (file.read_text(encoding="utf-8") for file in Path(folder).rglob("part-*"))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def test_live_collector_quarantines_invalid_lines(spark, awkward_dir, options):
    collector = LiveCollector(spark, options, live_statuses=("started", "created"))
    tags_df = collector.run(awkward_dir).select("status", "type").distinct()
    assert_same_rows(tags_df, [("started", "real_time"), ("created", "real_time")])
    assert_matches_statement(
        collector.quarantine(), "feed_line_quarantine", awkward_dir
    )


def test_ended_collector_quarantines_incomplete_exports(spark, awkward_dir, options):
    collector = EndedCollector(spark, options, live_statuses=("started", "created"))
    collector.run(awkward_dir)
    incomplete_exports = fetch_sql_rows(
        awkward_dir,
        """SELECT export_id FROM game_exports
           WHERE status NOT IN ('started', 'created')
             AND id || speed || players.white.user.name || players.black.user.name
                    || players.white.rating || players.black.rating IS NULL""",
    )
    assert incomplete_exports
    assert_same_rows(
        collector.quarantine.read().select("export_id"), incomplete_exports
    )

    records = json_lines(collector.records.path)
    assert {"winner" in record for record in records} == {True, False}
    assert all(record.get("winner", "") is not None for record in records)
    assert all(
        record["status"] != "created" and "opening_name" in record for record in records
    )


def test_messages_are_routed_to_dead_letter_or_clean_output(
    spark, awkward, awkward_dir, options
):
    job = DeadLetterRouter(spark, options)
    dlq_ids = {row.message_id for row in job.run(awkward_dir).collect()}
    valid_rows = [
        m.values() for m in awkward["topic_messages"] if m["message_id"] not in dlq_ids
    ]
    assert dlq_ids and valid_rows
    assert_same_rows(job.clean(), valid_rows)


def test_results_with_null_id_are_quarantined_as_raw_messages(
    spark, awkward, awkward_dir, options
):
    job = EndedGameUpserter(spark, options)
    job.run(awkward_dir)
    results = [
        m for m in fetch_decoded_messages(awkward_dir) if m["topic"] == "all_games"
    ]
    invalid_ids = {m["message_id"] for m in results if m["id"] is None}
    assert invalid_ids
    raw_rows = [
        m.values() for m in awkward["topic_messages"] if m["message_id"] in invalid_ids
    ]
    assert_same_rows(job.quarantine.read(), raw_rows)


def test_exported_envelopes_round_trip_through_json(spark, awkward_dir, options):
    df = exports.export_envelopes_json(spark, awkward_dir, options).drop(
        "export_id", "payload"
    )
    expected = [
        [item for item in row.asDict().items() if item != ("winner", None)]
        for row in df.collect()
    ]
    assert_same_rows(
        [record.items() for record in json_lines(options.target)], expected
    )


def test_invalid_panels_are_reported_as_skipped(spark, awkward_dir, options):
    saved_panels.saved_terms_panels(spark, awkward_dir, options)
    saved_panels.saved_histogram_panels(spark, awkward_dir, options)
    skipped_query = (
        f"SELECT panel_id, problem FROM '{options.target}/skipped_*/*.parquet'"
    )
    health = fetch_sql_rows(awkward_dir, STATEMENTS["saved_panel_health"])
    expected = [
        (row[0], row[-1]) for row in health if row[-1] in ("no_index", "unknown_field")
    ]
    assert {problem for _, problem in expected} == {"no_index", "unknown_field"}
    assert_same_rows(fetch_sql_rows(awkward_dir, skipped_query), expected)


def test_rerun_overwrites_csv_export(spark, awkward_dir, empty_dir, options):
    path = f"{options.target}/training_csv"
    for _ in range(2):
        game_count = training_data.training_csv_export(
            spark, awkward_dir, options
        ).count()
    assert (
        training.winner_model_train(spark, "", training_csv=path).count()
        == game_count
        > 0
    )
    training_data.training_csv_export(spark, empty_dir, options)
    assert spark.read.csv(path, header=True).count() == 0


def test_rerun_overwrites_dashboard(spark, awkward_dir, options):
    for _ in range(3):
        panels_df = dashboard.dashboard_refresh(spark, awkward_dir, options)
    stored_df = spark.read.parquet(f"{options.target}/dashboard").select(
        panels_df.columns
    )
    assert_matches_statement(stored_df, "dashboard_refresh", awkward_dir)


def test_train_test_split_depends_only_on_game_id(
    spark, awkward, awkward_dir, tmp_path, options
):
    rows = training_data.train_test_split_by_game(spark, awkward_dir, options).collect()
    games = awkward["training_games"]
    fields = ("id", "winner", "white_rating", "black_rating")
    assert_same_rows(
        [row[:-1] for row in rows], [[g[name] for name in fields] for g in games]
    )
    assignments = {(row.id, row.split) for row in rows}
    assert (
        len(assignments) == len(dict(assignments))
        and dict(assignments)[None] == "train"
    )
    test_count = sum(split == "test" for _, split in assignments)
    assert abs(test_count - 0.2 * len(assignments)) <= 2 * len(assignments) ** 0.5 + 1
    partitions = {folder.name for folder in Path(options.target).glob("sets/split=*")}
    assert partitions == {"split=train", "split=test"}

    write_table(tmp_path, "training_games", games[::-3])
    subset_rows = training_data.train_test_split_by_game(spark, str(tmp_path)).collect()
    assert {(row.id, row.split) for row in subset_rows} <= assignments


def test_index_pattern_must_match_full_name(spark, awkward_dir):
    def get_matching_indices(pattern):
        documents_df = indices.all_indices_scan(spark, awkward_dir, pattern)
        return {row.index_name for row in documents_df.collect()}

    assert get_matching_indices("*") == {"ended_docs", "live_docs"}
    assert get_matching_indices("l*s") == {"live_docs"}
    assert get_matching_indices("live") == get_matching_indices("live.docs") == set()


def test_dashboard_filters_to_last_n_minutes(spark, awkward, awkward_dir, tmp_path):
    names = ("ended_docs", "live_docs")
    cutoff = max(
        doc["created_at"] for name in names for doc in awkward[name]
    ) - timedelta(hours=2)
    for name in names:
        write_table(
            tmp_path,
            name,
            [doc for doc in awkward[name] if doc["created_at"] >= cutoff],
        )
    panels_df = dashboard.dashboard_refresh(spark, awkward_dir, last_minutes=120)
    assert_matches_statement(panels_df, "dashboard_refresh", str(tmp_path))


def test_compaction_preserves_documents_and_writes_one_file_per_day(
    spark, awkward_dir, options
):
    partition_count = indices.index_compaction(spark, awkward_dir, options).count()
    documents_df = indices.all_indices_scan(spark, f"{options.target}/compacted")
    assert_matches_statement(documents_df, "all_indices_scan", awkward_dir)
    assert len(documents_df.inputFiles()) == partition_count


def test_compaction_rerun_rewrites_only_changed_partitions(
    spark, awkward, tmp_path, options
):
    def compact_and_list_files():
        indices.index_compaction(spark, str(tmp_path), options)
        return set(Path(options.target).glob("compacted/*/day=*/*.parquet"))

    for name in ("ended_docs", "live_docs"):
        write_table(tmp_path, name, awkward[name][1:], "first")
    initial_files = compact_and_list_files()
    write_table(tmp_path, "live_docs", awkward["live_docs"][:1], "second")
    assert len(compact_and_list_files() - initial_files) == 1
    documents_df = indices.all_indices_scan(spark, f"{options.target}/compacted")
    assert_matches_statement(documents_df, "all_indices_scan", str(tmp_path))

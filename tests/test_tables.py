"""Tests that table sinks replace atomically, write idempotently and delete only their own files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boardwatch.folders import REPLACED_DIR, AtomicFolder
from boardwatch.operators.literals import literal_table
from boardwatch.schemas import DATE, LONG, STRING, make_schema
from boardwatch.sinks.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    DayPartitionedTable,
    PublishedTable,
    VersionedStore,
    publish,
)
from tests.compare import assert_same_rows

COUNT_SCHEMA = make_schema(key=STRING, n=LONG)
DAILY_COUNT_SCHEMA = make_schema(COUNT_SCHEMA, day=DATE)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def counts(spark, *rows):
    return literal_table(spark, rows, COUNT_SCHEMA).coalesce(1)


def make_daily_counts_df(spark, *rows):
    return literal_table(spark, rows, DAILY_COUNT_SCHEMA)


def add_up(rows):
    return rows.groupBy("key", "day").agg(F.sum("n").alias("n"))


def make_folder(path):
    Path(path).mkdir()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(counts(spark, ("a", 1)), path)

    def write_then_fail(path):
        counts(spark, ("b", 2)).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        PublishedTable(spark, path).replace(write_then_fail)
    assert_same_rows(spark.read.parquet(path), [("a", 1)])


def test_overwrite_deletes_own_versions_and_backs_up_previous_run(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(counts(spark, ("a", 0)), path)
    rerun_table = PublishedTable(spark, path)
    for version in (1, 2, 3):
        rerun_table.write(counts(spark, ("a", version)))
    assert_same_rows(spark.read.parquet(path), [("a", 3)])
    (backup_dir,) = (tmp_path / REPLACED_DIR).iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), [("a", 0)])


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(counts(spark, ("a", 1)), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    VersionedStore(spark, str(tmp_path)).add(make_folder)
    rerun_store = VersionedStore(spark, str(tmp_path))
    for _ in range(RETAINED_VERSIONS + 2):
        rerun_store.add(make_folder)
    assert rerun_store.numbers() == [0, *range(3, RETAINED_VERSIONS + 3)]


def test_second_writer_to_same_path_is_rejected(spark, tmp_path):
    AtomicFolder(spark, str(tmp_path)).create("part", make_folder)
    with pytest.raises(FileExistsError):
        AtomicFolder(spark, str(tmp_path)).create("part", make_folder)


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), COUNT_SCHEMA)
    assert_same_rows(table.read(), [])
    for batch_id in (0, 1, 1):
        table.append(batch_id, counts(spark, ("a", batch_id)))
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), DAILY_COUNT_SCHEMA)
    table.merge(
        0, make_daily_counts_df(spark, ("a", 1, MONDAY), ("a", 1, TUESDAY)), add_up
    )
    monday_files = table.read([MONDAY]).inputFiles()
    for batch_id in (1, 1, 2):
        table.merge(
            batch_id,
            make_daily_counts_df(spark, ("a", 10, TUESDAY), (None, 1, TUESDAY)),
            add_up,
        )
    expected = [("a", 1, MONDAY), ("a", 21, TUESDAY), (None, 2, TUESDAY)]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_recovers_from_failure_between_partition_commits(spark, tmp_path, monkeypatch):
    initial_df = make_daily_counts_df(
        spark, ("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, TUESDAY)
    )
    DayPartitionedTable(spark, str(tmp_path), DAILY_COUNT_SCHEMA).rewrite(
        0, [], initial_df
    )
    original_move_in = AtomicFolder.move_in

    def move_then_fail(*args, **kwargs):
        original_move_in(*args, **kwargs)
        raise OSError("stopped")

    scope_df = initial_df.filter("key < 'c'").select("day", "key")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(AtomicFolder, "move_in", move_then_fail)
        DayPartitionedTable(spark, str(tmp_path), DAILY_COUNT_SCHEMA).replace(
            1, make_daily_counts_df(spark, ("b", 2, TUESDAY)), scope_df
        )
    assert spark.read.parquet(str(tmp_path)).filter("key = 'b'").count() == 1

    recovered_table = DayPartitionedTable(spark, str(tmp_path), DAILY_COUNT_SCHEMA)
    assert recovered_table.has(1)
    assert_same_rows(recovered_table.read(), [("b", 2, TUESDAY), ("c", 1, TUESDAY)])

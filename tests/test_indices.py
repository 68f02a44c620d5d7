"""Test index discovery from directory contents and rollover without duplicate documents."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boardwatch.catalog import JOBS
from boardwatch.plans.dashboard import dashboard_refresh
from boardwatch.plans.indices import all_indices_scan
from boardwatch.plans.rollover import index_rollover_catalog
from tests.awkward import write_table
from tests.compare import assert_matches_statement, assert_same_rows

DOCUMENT = {
    "doc_id": 1,
    "created_at": datetime(2023, 1, 2),
    "winner": "black",
    "clock": "3+2",
}


def write_file(path: Path, row: dict = DOCUMENT) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([row]), path)


def test_discovers_fully_written_document_tables_as_indices(spark, tmp_path):
    write_table(tmp_path, "ended_docs", [DOCUMENT | {"winner": "white"}])
    write_file(tmp_path / "ended_docs_2023.parquet")
    write_file(tmp_path / "old_docs/year=2023/part.parquet")
    write_file(tmp_path / "labels_docs.parquet", {"doc_id": 1})
    write_file(tmp_path / "_staging-1/part.parquet")
    write_file(tmp_path / "nested/old_docs.parquet/part.parquet")
    for name in ("half_docs/part.parquet", "half_docs/_temporary/part.parquet"):
        write_file(tmp_path / name)
    (tmp_path / "cut_docs.parquet").write_bytes(b"PAR1, and cut off for the test")
    (tmp_path / "notes.txt").write_text("no table")

    docs_df = all_indices_scan(spark, str(tmp_path), "*").select("index_name", "clock")
    expected = [("ended_docs", None), ("ended_docs_2023", "3+2"), ("old_docs", "3+2")]
    assert_same_rows(docs_df, expected)
    panels_df = dashboard_refresh(spark, str(tmp_path)).select("bucket", "cnt")
    assert_same_rows(panels_df, [("black", 2), ("white", 1)])


def test_repeated_rollover_stores_each_document_exactly_once(
    spark, awkward, awkward_dir, options
):
    indices_dir = Path(options.target, "indices")
    index_rollover_catalog(spark, awkward_dir, options, before="2025-01-01")
    catalog_df = index_rollover_catalog(spark, awkward_dir, options)
    assert_matches_statement(catalog_df, "index_rollover_catalog", awkward_dir)
    stored_df = all_indices_scan(spark, str(indices_dir), "*").drop("index_name")
    assert_same_rows(
        stored_df, all_indices_scan(spark, awkward_dir).drop("index_name").collect()
    )
    for job in ("dashboard_refresh", "dashboard_per_game"):
        assert_matches_statement(JOBS[job](spark, str(indices_dir)), job, awkward_dir)

    write_file(indices_dir / "ended_docs_2023_01_02.parquet/part.parquet")
    catalog_df = index_rollover_catalog(spark, awkward_dir, options)
    total_row = catalog_df.filter("index_pattern = '*' AND index_name IS NULL").first()
    assert (
        total_row.documents
        == len(awkward["ended_docs"]) + len(awkward["live_docs"]) + 1
    )


def test_rollover_refuses_to_overwrite_index_owned_by_another_job(
    spark, awkward_dir, options
):
    other_job_file = Path(options.target, "indices/ended_docs.parquet/part.parquet")
    write_file(other_job_file)
    with pytest.raises(FileExistsError, match="another job"):
        index_rollover_catalog(spark, awkward_dir, options)
    assert other_job_file.exists()

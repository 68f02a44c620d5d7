"""The CLI exposes every job and forwards job-specific arguments."""

import re
from pathlib import Path

import pytest

from boardwatch import cli
from boardwatch.catalog import JOBS
from tests.compare import STATEMENTS, assert_same_rows, fetch_sql_rows


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out
    assert JOBS.keys() <= set(parser.format_help().split())


def test_job_docs_match_catalog():
    guide = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(JOBS)


def test_report_job_accepts_parameter_and_writes_output(main, awkward_dir, tmp_path):
    main(
        "biggest_upsets",
        "--data",
        awkward_dir,
        "--size",
        1,
        "--output",
        tmp_path / "upsets",
    )
    actual = fetch_sql_rows(
        awkward_dir, f"SELECT id FROM '{tmp_path}/upsets/*.parquet'"
    )
    top_ranked_sql = f"SELECT id FROM ({STATEMENTS['biggest_upsets']}) WHERE pos = 1"
    assert actual
    assert_same_rows(actual, fetch_sql_rows(awkward_dir, top_ranked_sql))


def test_streaming_job_accepts_source_target_and_checkpoint(
    main, awkward_dir, options, capsys
):
    source = f"{awkward_dir}/topic_messages.parquet"
    path_args = [
        "--source",
        source,
        "--target",
        options.target,
        "--checkpoint",
        options.checkpoint,
    ]
    main("ended_stream_ingest", *path_args)
    assert "white_rating" in capsys.readouterr().out
    assert Path(options.target, "ended_docs.parquet").is_dir()
    assert Path(options.checkpoint, "commits/0").is_file()

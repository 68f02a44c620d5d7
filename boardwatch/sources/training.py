"""Training games from the Parquet table or from CSV files. All columns are strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardwatch.folders import AtomicFolder
from boardwatch.sinks.tables import PublishedTable
from boardwatch.sources.tables import read_table

# Standard CSV that preserves text exactly: quotes are doubled and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Empty marker file indicating that fields in a directory's CSV files may contain line breaks.
MULTILINE_MARKER = "_multiline"


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header. Mismatched headers fail rather than misalign columns.

    Each line holds one game, so large files can be split across tasks. If the directory has the
    multiline marker, each file is read in full by a single task.
    """
    is_multiline = AtomicFolder(spark, path).has(MULTILINE_MARKER)
    return spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=is_multiline, enforceSchema=False
    )


def publish_training_csv(
    games_df: DataFrame, path: str, *, line_breaks: bool
) -> DataFrame:
    """Overwrite `path` with `games_df` as CSV and read it back as the training jobs do.

    Args:
        line_breaks: Whether fields may contain line breaks.
    """
    spark = games_df.sparkSession

    def write_csv(output_dir: str) -> None:
        games_df.write.options(**CSV_OPTIONS).csv(output_dir)
        if line_breaks:
            AtomicFolder(spark, output_dir).write_text(MULTILINE_MARKER, "")

    return read_training_csv(spark, PublishedTable(spark, path).replace(write_csv))


def read_training(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Read the CSV files at `csv_path` if given, otherwise the `training_games` table."""
    return (
        read_training_csv(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "training_games")
    )

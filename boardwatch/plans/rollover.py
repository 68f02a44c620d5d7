"""Weekly index rollover and a catalog of the indices matched by each saved index pattern."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.folders import AtomicFolder
from boardwatch.functions.times import to_day, to_week_start
from boardwatch.operators.joins import lookup
from boardwatch.options import RunOptions
from boardwatch.schemas import INDICES
from boardwatch.session import cut_lineage, run_concurrently
from boardwatch.sinks.tables import publish
from boardwatch.sources.indices import union_indices, find_indices, match_index_names
from boardwatch.sources.tables import read_table, table_path

ROLLOVER_DATE = "2024-04-08"


def index_rollover_catalog(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    before: str = ROLLOVER_DATE,
) -> DataFrame:
    """Roll older documents over into weekly indices and return the index pattern catalog.

    Writes to the `indices` folder one index per table and week for documents older than `before`,
    one under the base table name for the rest, and the panel definitions. Panel jobs can use the
    folder as their `data_dir`. Indices written by other jobs are kept and included in the catalog.
    """
    folder = f"{options.folder(spark)}/indices"
    cutoff_date = date.fromisoformat(before)
    panels = read_table(spark, data_dir, "panel_defs")
    tasks = [partial(publish, panels, table_path(folder, "panel_defs"))]
    for name in INDICES:
        documents = read_table(spark, data_dir, name)
        tasks.append(partial(roll_over, documents, name, folder, cutoff_date))
    run_concurrently(spark, *tasks)
    return build_index_catalog(spark, folder)


def roll_over(documents: DataFrame, name: str, path: str, first_kept: date) -> None:
    """Write `documents` to the indices `name` and `name_<Monday>`, replacing any previous rollover.

    All indices are staged in one pass before any is moved into place. Those from a previous
    rollover are identified by a marker file and moved out first, so no document is ever duplicated.
    """
    spark = documents.sparkSession
    marker_file = f"_rolled_from_{name}"
    weekly_index = F.concat(
        F.lit(f"{name}_"), F.date_format(to_week_start("created_at"), "yyyy_MM_dd")
    )
    target_index = F.when(to_day("created_at") < first_kept, weekly_index).otherwise(
        name
    )
    by_index = documents.withColumn("index", target_index).hint("rebalance", "index")

    folder = AtomicFolder(spark, path)
    staged = AtomicFolder(
        spark, folder.stage(by_index.write.partitionBy("index").parquet)
    )
    destinations = {
        f"index={index}": f"{index}.parquet" for index in staged.values_of("index")
    }
    previous_entries = [
        entry for entry in folder.names() if folder.has(f"{entry}/{marker_file}")
    ]
    if (
        conflicts := set(destinations.values())
        .intersection(folder.names())
        .difference(previous_entries)
    ):
        raise FileExistsError(
            f"{sorted(conflicts)} in {path} were written by another job."
        )
    for entry in previous_entries:
        folder.set_aside(entry)
    for partition, entry in destinations.items():
        AtomicFolder(spark, staged.child(partition)).write_text(marker_file, "")
        folder.move_in(staged.child(partition), entry)


def build_index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each saved pattern and matching index, plus a total row per pattern."""
    indices = find_indices(spark, data_dir)
    patterns = (
        read_table(spark, data_dir, "panel_defs")
        .select("index_pattern")
        .dropna()
        .distinct()
    )
    matched_index = F.explode(match_index_names(F.col("index_pattern"), indices))
    matches = patterns.withColumn("index_name", matched_index)
    games = cut_lineage(
        union_indices(spark, indices)
        .groupBy("index_name", "id")
        .agg(
            F.count("*").alias("documents"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    index_metrics = matches.join(
        games.groupBy("index_name").agg(*_game_metric_aggs()), "index_name", "left"
    )
    matched_games = lookup(games, matches, ["index_name"], "inner")
    distinct_games = matched_games.groupBy("index_pattern", "id").agg(
        *_game_metric_aggs()
    )
    totals = distinct_games.groupBy("index_pattern").agg(*_game_metric_aggs())
    return (
        index_metrics.unionByName(
            patterns.join(totals, "index_pattern", "left"), allowMissingColumns=True
        )
        .fillna(0)
        .select(
            "index_pattern", "index_name", "documents", "games", "first_at", "last_at"
        )
    )


def _game_metric_aggs() -> list[Column]:
    """Return the catalog's aggregate expressions for input with one row per game."""
    return [
        F.sum("documents").alias("documents"),
        F.count("id").alias("games"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]

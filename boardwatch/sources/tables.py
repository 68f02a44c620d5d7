"""Helpers for batch and streaming reads of Parquet tables with their declared schemas.

Each table is stored in the file or directory `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.folders import AtomicFolder
from boardwatch.operators.games import get_latest_games
from boardwatch.schemas import TABLE_SCHEMAS

# Approximate maximum size of a row group (read by one task), and the row group count that always
# provides enough parallelism.
_ROW_GROUP_BYTES = 128 * 2**20
_SUFFICIENT_ROW_GROUPS = 64

# Minimum input size that justifies a task, and the size below which shuffling is faster than
# measuring scan parallelism.
_MIN_TASK_BYTES = 128 * 2**10
_SMALL_INPUT_BYTES = 32 * 2**20

# A shuffle is not worth its cost if the scan already uses this fraction of the cores.
_MIN_CORE_UTILIZATION = 0.75


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, excluding any additional partition columns."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON or CSV strings, partitioned so even a small file parses in parallel."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ended games index, deduplicated to the latest result for each game."""
    return get_latest_games(read_table(spark, data_dir, "ended_docs"))


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` evenly if scanning the files at `path` would leave many cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_row_groups = total_bytes = 0
    for file_size in AtomicFolder(df.sparkSession, path).file_sizes():
        num_row_groups += math.ceil(file_size / _ROW_GROUP_BYTES)
        total_bytes += file_size
        if num_row_groups >= min(num_cores / 2, _SUFFICIENT_ROW_GROUPS):
            return df
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    num_scan_tasks = (
        _count_nonempty_scan_tasks(df.sparkSession, path)
        if total_bytes > _SMALL_INPUT_BYTES
        else num_row_groups
    )
    return (
        df.repartition(num_partitions)
        if num_scan_tasks < _MIN_CORE_UTILIZATION * num_partitions
        else df
    )


def _count_nonempty_scan_tasks(spark: SparkSession, path: str) -> int:
    """Count the scan tasks that are assigned a row group. Reads only the Parquet footers."""
    return spark.read.parquet(path).select(F.spark_partition_id()).distinct().count()

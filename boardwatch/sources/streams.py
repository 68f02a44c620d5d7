"""Streaming table readers that use the source configured in the run options."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from boardwatch.folders import AtomicFolder
from boardwatch.options import RunOptions
from boardwatch.schemas import TABLE_SCHEMAS, TOPICS
from boardwatch.sources.brokers import create_broker, filter_from_start_position
from boardwatch.sources.tables import repartition_if_needed, table_path


def create_rate_limited_reader(
    spark: SparkSession, options: RunOptions
) -> DataStreamReader:
    """Create a stream reader limited to `options.files_per_batch` files per trigger, if set."""
    if options.files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", options.files_per_batch)
    return spark.readStream


def open_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    options: RunOptions,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Stream `table` from its broker if one is configured, otherwise from Parquet.

    A broker subscription covers only the given `topics`.
    """
    reader = create_rate_limited_reader(spark, options)
    is_topic_table = table == "topic_messages"
    if is_topic_table and (broker := create_broker(options)):
        return broker.subscribe(spark, reader, topics, options)

    path = options.source or table_path(data_dir, table)
    # A file stream cannot read a single file by path, so use a glob that matches only that file.
    path_glob = (
        re.sub(r"[^/]+$", r"{\g<0>}", path)
        if AtomicFolder(spark, path).is_file()
        else path
    )
    df = reader.schema(TABLE_SCHEMAS[table]).parquet(path_glob)
    if is_topic_table:
        df = filter_from_start_position(
            df, lambda: spark.read.schema(TABLE_SCHEMAS[table]).parquet(path), options
        )
    # Existing files do not predict the size of later batches in a long-running stream.
    return df if options.every else repartition_if_needed(df, path)

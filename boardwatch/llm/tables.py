"""Corpus table readers, and the projections and joins shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.joins import LookupJoin, fits_broadcast
from boardwatch.session import cached, materialize_as_parquet
from boardwatch.sources.tables import repartition_if_needed, table_path

ROW_KEY = ["known_id", "text_hash"]

# Sentinel for a null `doc_id` in a row key, chosen so that these rows sort last.
NO_ID = 2**63 - 1

# Bytes of text that a task processes per batch.
BATCH_BYTES = 3 * 2**20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Target and minimum rows per file for intermediate tables. Files shrink toward the minimum when
# that increases read parallelism.
_ROWS_PER_FILE = 250_000
_MIN_ROWS_PER_FILE = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id`, `text`, `lang`, `source` and `n_chars`, partitioned across the cores."""
    path = table_path(data_dir, "documents")
    return repartition_if_needed(spark.read.parquet(path), path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `quality` (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` (a numeric array)."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's columns."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    The default allows 64 MB per batch, and a task holds several copies outside Spark's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` columns, which identify and order rows despite null or duplicate ids."""
    known_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return [
        known_id.alias("known_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `ROW_KEY` is in `keys_df`, or exclude them if `how` is 'left_anti'."""
    keyed_df = docs.select(*row_key_columns(), F.struct("*").alias("row"))
    return join_lookup(keyed_df, keys_df.select(*ROW_KEY), ROW_KEY, how).select("row.*")


def join_lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a narrow lookup `table` to `df`, broadcasting it if possible to avoid a shuffle."""
    table = materialize_compact(table)
    return LookupJoin(df, join_keys, fits_broadcast(table)).join(df, table, how)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as Parquet, choosing the file count from its row count.

    Candidate and link tables are often small relative to the corpus. With one file per shuffle
    partition, file overhead would dominate and inflate the planner's size estimate.
    """
    with cached(df):
        row_count = df.count()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_files = max(
            math.ceil(row_count / _ROWS_PER_FILE),
            min(row_count // _MIN_ROWS_PER_FILE, parallelism),
            1,
        )
        return materialize_as_parquet(df.coalesce(num_files))

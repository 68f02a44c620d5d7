"""Jobs that scan, audit, deduplicate and compact the live and ended indices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day
from boardwatch.operators.literals import literal_table
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    ENDED_GAME_SCHEMA,
    INDICES,
    LONG,
    RATINGS,
    RESULT_FIELDS,
    STRING,
    make_schema,
)
from boardwatch.session import map_concurrently
from boardwatch.sinks.tables import DayPartitionedTable, publish
from boardwatch.sources.indices import read_indices
from boardwatch.sources.tables import read_table, table_path


def all_indices_scan(
    spark: SparkSession, data_dir: str, pattern: str = "*_docs"
) -> DataFrame:
    """Union all indices whose names match `pattern`, even if their schemas differ."""
    return read_indices(spark, data_dir, pattern)


def live_index_dedupe(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Remove duplicate snapshots caused by restarts and write the live index to `live_docs`.

    Duplicates may have different predictions; the last one written is kept, and `copies` holds the
    row count before deduplication.
    """
    documents_df = read_table(spark, data_dir, "live_docs")
    dedup_keys = [
        name for name in documents_df.columns if name not in ("doc_id", "prediction")
    ]
    deduplicated_df = documents_df.groupBy(*dedup_keys).agg(
        F.max("doc_id").alias("doc_id"),
        F.max_by("prediction", "doc_id").alias("prediction"),
        F.count("*").alias("copies"),
    )
    return publish(
        deduplicated_df.select(*documents_df.columns, "copies"),
        f"{options.folder(spark)}/live_docs",
    )


def index_compaction(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Compact both indices' small streaming output files into larger files, partitioned by day.

    Other jobs can use the `compacted` output as their data directory to benefit from partition
    pruning. A rerun rewrites only the partitions that have changed. Returns the document count and
    `doc_id` range per index and day.
    """
    compacted_dir = f"{options.folder(spark)}/compacted"

    def compact_index(index_name: str) -> None:
        documents_df = read_table(spark, data_dir, index_name).withColumn(
            "day", to_day("created_at")
        )
        target_table = DayPartitionedTable(
            spark,
            table_path(compacted_dir, index_name),
            documents_df.schema,
            order=["id"],
        )
        changed_days = []
        if target_table.days():
            changed_days = list(
                {
                    day
                    for day, *_ in _compute_daily_checksums(documents_df)
                    ^ _compute_daily_checksums(target_table.read())
                }
            )
            documents_df = documents_df.filter(F.col("day").isin(changed_days))
        target_table.rewrite(None, changed_days, documents_df)

    map_concurrently(spark, compact_index, INDICES)
    by_day = read_indices(spark, compacted_dir).groupBy(
        "index_name", to_day("created_at").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def ended_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List games whose result was indexed more than once, and report conflicting versions."""
    versions_df = (
        read_table(spark, data_dir, "ended_docs")
        .filter(F.col("id").isNotNull())
        .groupBy("id", *RESULT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("latest"),
        )
    )
    winner_partially_null = F.bool_or(F.col("winner").isNull()) & F.bool_or(
        F.col("winner").isNotNull()
    )
    winners_differ = ~F.min("winner").eqNullSafe(F.max("winner"))
    games_df = versions_df.groupBy("id").agg(
        F.sum("copies").alias("documents"),
        F.count("*").alias("versions"),
        F.min_by("winner", "first_doc").alias("first_winner"),
        F.max_by("winner", "last_doc").alias("last_winner"),
        (winner_partially_null | winners_differ).alias("winner_disputed"),
        F.min("earliest").alias("first_at"),
        F.max("latest").alias("last_at"),
    )
    return games_df.filter(F.col("documents") > 1)


def index_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, producer defaults and distinct values in each game field of both indices.

    Lenient parsing yields nulls, and producers default unknown values to an empty string or 0.
    """
    value_counts_df = reduce(
        DataFrame.unionByName,
        [_value_counts(read_table(spark, data_dir, name), name) for name in INDICES],
    )
    default_value = F.when(F.col("field_name").isin(*RATINGS), "0").otherwise("")

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts_df.groupBy("index_name", "field_name").agg(
        F.sum("count").alias("documents"),
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        count_rows_where(F.col("value") == default_value).alias("default_count"),
        F.count("value").alias("distinct_count"),
    )


def _compute_daily_checksums(documents_df: DataFrame) -> set[Row]:
    """Return each day's row count and checksum, for change detection."""
    checksum = F.bit_xor(F.xxhash64(*documents_df.columns))
    return set(documents_df.groupBy("day").agg(F.count("*"), checksum).collect())


def _value_counts(documents_df: DataFrame, index_name: str) -> DataFrame:
    """Count rows per field and value, adding zero-count rows so that every field always appears."""
    fields = [name for name in ENDED_GAME_SCHEMA.names if name in documents_df.columns]
    strings_df = documents_df.select([F.col(name).cast("string") for name in fields])
    unpivoted_df = strings_df.unpivot([], fields, "field_name", "value")
    counts_df = unpivoted_df.groupBy("field_name", "value").count()
    zero_counts_df = literal_table(
        documents_df.sparkSession,
        [(name, 0) for name in fields],
        make_schema(field_name=STRING, count=LONG),
    )
    padded_df = counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
    return padded_df.withColumn("index_name", F.lit(index_name))

"""Readers for indices: the Parquet tables in a data directory with `doc_id` and `created_at`."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.folders import AtomicFolder
from boardwatch.operators.literals import empty_table
from boardwatch.schemas import INDICES, TABLE_SCHEMAS, STRING, make_schema
from boardwatch.sources.tables import read_table

_REQUIRED_COLUMNS = {"doc_id", "created_at"}
_DECLARED_TYPES = {
    field.name: field.dataType for name in INDICES for field in TABLE_SCHEMAS[name]
}


def find_indices(
    spark: SparkSession, data_dir: str, pattern: str = "*"
) -> dict[str, DataFrame]:
    """Return the indices whose full name matches `pattern`, where `*` is the only wildcard.

    An index name is its file or directory name without the `.parquet` suffix. Hidden entries and
    tables whose first write is still in progress are skipped. Inspecting a table's schema costs
    one directory listing and one Parquet footer read.
    """
    name_regex = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
    folder = AtomicFolder(spark, data_dir)
    indices = {}
    if not folder.has("."):
        raise FileNotFoundError(f"There is no data folder {data_dir}.")
    for entry in sorted(folder.names()):
        name = entry.removesuffix(".parquet")
        is_declared = name != entry and name in TABLE_SCHEMAS
        if not name_regex.fullmatch(name) or (is_declared and name not in INDICES):
            continue
        if is_declared:
            indices[name] = read_table(spark, data_dir, name)
        elif _REQUIRED_COLUMNS.issubset(folder.parquet_columns(entry)):
            indices[name] = _cast_to_declared_types(
                spark.read.parquet(folder.child(entry))
            )
    return indices


def read_indices(spark: SparkSession, data_dir: str, pattern: str = "*") -> DataFrame:
    """Read all indices whose name matches `pattern` and combine them with `union_indices`."""
    return union_indices(spark, find_indices(spark, data_dir, pattern))


def union_indices(spark: SparkSession, indices: Mapping[str, DataFrame]) -> DataFrame:
    """Union indices by column name, adding `index_name` and filling missing columns with null."""
    dfs = [empty_table(spark, make_schema(index_name=STRING, **_DECLARED_TYPES))]
    dfs += [
        index_df.withColumn("index_name", F.lit(name))
        for name, index_df in indices.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def match_index_names(pattern: Column, names: Iterable[str]) -> Column:
    """Return an array of the index `names` that match each row's wildcard pattern."""
    escaped_pattern = F.regexp_replace(pattern, r"[\\%_]", r"\\$0")
    candidates = F.lit(list(names)).cast("array<string>")
    return F.filter(
        candidates, lambda name: F.like(name, F.translate(escaped_pattern, "*", "%"))
    )


def _cast_to_declared_types(index_df: DataFrame) -> DataFrame:
    declared_cols = _DECLARED_TYPES.keys() & set(index_df.columns)
    return index_df.withColumns(
        {name: F.col(name).try_cast(_DECLARED_TYPES[name]) for name in declared_cols}
    )

"""Parse JSON text into typed columns, leniently for ingestion and strictly for validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.functions.json_text import parse_first_object, parse_strict_object


def parse_leniently(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse `text` with `parse_first_object` and add the fields of `schema` as columns."""
    return _with_parsed(rows, parse_first_object(text, schema)).select(
        *rows.columns, "_parsed.*"
    )


def parse_strictly(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse `text` with `parse_strict_object` and add `shape` and the fields of `schema`."""
    parsed = _with_parsed(rows, parse_strict_object(text, schema))
    return parsed.select(*rows.columns, "_parsed.shape", "_parsed.fields.*")


def first_null_field(*paths: str) -> Column:
    """Return the first column path whose value is null, or null if there is none."""
    return F.coalesce(*[F.when(F.col(path).isNull(), path) for path in paths])


def _with_parsed(rows: DataFrame, parse_expr: Column) -> DataFrame:
    """Add `_parsed` through a generator, so Catalyst cannot inline the parser into later filters."""
    return rows.withColumn("_parsed", F.explode(F.array(parse_expr)))

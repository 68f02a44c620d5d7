"""Unpivot columns to long format, so that a single aggregation covers them all."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.schemas import RATINGS, SIDES


def unpivot_fields(
    df: DataFrame,
    fields: Mapping[str, str],
    label_col: str,
    value_col: str,
    *keep_cols: str,
) -> DataFrame:
    """Unpivot to one row per non-null value. `fields` maps each label to its source column."""
    aliased = df.select(
        *keep_cols, *[F.col(field).alias(label) for label, field in fields.items()]
    )
    return aliased.unpivot(list(keep_cols), list(fields), label_col, value_col).filter(
        F.col(value_col).isNotNull()
    )


def unpivot_ratings(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the rating columns to one row per non-null `rating`, with its `side`."""
    return unpivot_fields(
        df, dict(zip(SIDES, RATINGS, strict=True)), "side", "rating", *keep_cols
    )

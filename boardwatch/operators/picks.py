"""Select the first, last or top N rows per key, reducing hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.session import get_shuffle_partitions

# The largest N for which Spark applies a per-task top-N limit before the shuffle.
MAX_TOP_ROWS = 1000


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order_by`, with `aggregates` computed over all its rows."""
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by `order_by`, with `aggregates` computed over all its rows."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, numbered from 1 in `pos`.

    Spark plans this as a partial `WindowGroupLimit`, so each task shuffles at most `n` rows per key.
    That does not apply above `MAX_TOP_ROWS`, so a salted top-N pass reduces each key first.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("pos", row_number).filter(F.col("pos") <= n)

    if n > MAX_TOP_ROWS:
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
        )
        df = limit_per_group(df, *keys, salt)
    return limit_per_group(df, *keys)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return aggregated.select(*keys, "_row.*", *aggregates)

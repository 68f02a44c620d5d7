"""Top-terms panels: a field's most frequent values, their percentages, and an "Other" bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.numbers import percent
from boardwatch.operators.picks import MAX_TOP_ROWS, top_n_per_key
from boardwatch.operators.timeline import RunningCount, Timeline

OTHER = "Other"


def top_terms(counts_df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the top `size` rows of each panel by `cnt`, with their rank in `pos`.

    `keys` identify the panel. Ties are broken by `term` in ascending order, nulls last.
    """
    if size <= MAX_TOP_ROWS:
        return top_n_per_key(
            counts_df, keys, [F.desc("cnt"), F.asc_nulls_last("term")], size
        )
    sortable_df = counts_df.withColumns(
        {"_rarity": -F.col("cnt"), "_null": F.col("term").isNull()}
    )
    ranked_df = (
        Timeline.of(sortable_df, keys, ["_rarity", "_null", "term"])
        .scan(pos=RunningCount())
        .rows
    )
    return ranked_df.filter(F.col("pos") <= size).select(
        *counts_df.columns, F.col("pos").cast("int")
    )


def with_other_bucket(
    top_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append a row, flagged `is_other`, that totals each panel's terms not in `top_df`, if any.

    This reads `counts_df` a second time, so it should be materialized.
    """
    totals_df = counts_df.groupBy(*keys).agg(
        F.lit(OTHER).alias("term"), F.sum("cnt").alias("total")
    )
    combined_df = top_df.select(*keys, "pos", "term", "cnt").unionByName(
        totals_df, allowMissingColumns=True
    )
    panel_window = Window.partitionBy(*keys)
    return combined_df.select(
        *keys,
        F.coalesce("pos", F.max("pos").over(panel_window) + 1).alias("pos"),
        "term",
        F.coalesce("cnt", F.col("total") - F.sum("cnt").over(panel_window)).alias(
            "cnt"
        ),
        F.col("pos").isNull().alias("is_other"),
    ).filter(F.col("cnt") > 0)


def with_percent(top_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `pct`, each row's `cnt` as a percentage of the total over its panel's displayed rows."""
    total = F.sum("cnt").over(Window.partitionBy(*keys))
    return top_df.withColumn("pct", percent(F.col("cnt"), total))

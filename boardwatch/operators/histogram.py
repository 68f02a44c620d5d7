"""Integer histograms with automatic bin widths and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.numbers import auto_width, floor_to
from boardwatch.operators.joins import lookup

# A narrow fixed width and one outlier can produce millions of bins, so generate them in blocks.
_BINS_PER_BLOCK = 10_000


def build_histograms(
    counts: DataFrame,
    keys: Sequence[str],
    *,
    few: bool = False,
    fixed_width: str | None = None,
) -> DataFrame:
    """Bin value counts into `pos`, `bin_start`, `width` and `cnt`. Empty bins have a null `cnt`.

    Args:
        counts: Rows with a non-null `value` and its `cnt`. This DataFrame is read twice.
        keys: The grouping columns that identify a histogram.
        few: Whether there are known to be few enough histograms to broadcast one row for each.
        fixed_width: The column holding each histogram's bin width. If the width is null or not
            positive, it is derived from the range of the values.
    """
    width = auto_width(F.min("value"), F.max("value"))
    if fixed_width:
        width = F.when(F.max(fixed_width) > 0, F.max(fixed_width)).otherwise(width)
    ranges = counts.groupBy(*keys).agg(
        width.alias("width"),
        floor_to(F.min("value"), width).alias("lowest"),
        floor_to(F.max("value"), width).alias("highest"),
    )
    joined = (
        counts.join(F.broadcast(ranges), list(keys))
        if few
        else lookup(counts, ranges, keys)
    )
    binned_counts = joined.withColumn(
        "bin_start", floor_to(F.col("value"), F.col("width"))
    )
    all_bins = (
        _explode_bins_in_blocks(ranges, keys)
        if fixed_width
        else _explode_bins(ranges, "lowest", "highest")
    )
    position = ((F.col("bin_start") - F.col("lowest")) / F.col("width") + 1).cast(
        "long"
    )
    return (
        binned_counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*keys, position.alias("pos"), "bin_start", "width")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _explode_bins(
    ranges: DataFrame, start: Column | str, stop: Column | str
) -> DataFrame:
    return ranges.withColumn("bin_start", F.explode(F.sequence(start, stop, "width")))


def _explode_bins_in_blocks(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    stride = F.col("width") * _BINS_PER_BLOCK
    blocks = ranges.withColumn(
        "block", F.explode(F.sequence("lowest", "highest", stride))
    )
    block_end = F.least(F.col("highest"), F.col("block") + stride - 1)
    return _explode_bins(blocks.repartition(*keys, "block"), "block", block_end)

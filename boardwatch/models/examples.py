"""Build labelled examples from games and split them into train and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.chess import OUTCOMES, rating_from_text
from boardwatch.schemas import RATINGS

SEED = 1001
TRAIN_SHARE = 0.8

_HASH_BUCKETS = 1_000_000


def with_label(games: DataFrame) -> DataFrame:
    """Add `label`: the winner, or 'draw' if `winner` is null."""
    return games.withColumn("label", F.coalesce("winner", F.lit("draw")))


def has_valid_label() -> Column:
    return F.col("label").isin(*OUTCOMES)


def clean_examples(games: DataFrame) -> DataFrame:
    """Keep games with a valid label and two parseable ratings. Rating strings are unchanged."""
    white, black = (rating_from_text(F.col(name)) for name in RATINGS)
    return with_label(games).filter(
        has_valid_label() & white.isNotNull() & black.isNotNull()
    )


def aggregate_examples(examples: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Aggregate identical examples into one row, with their count in `games`.

    Ratings have only a few thousand distinct values, so the output size plateaus as the input
    grows, which keeps iterative training cheap.
    """
    return examples.groupBy(*extra_keys, *RATINGS, "label").agg(
        F.count("*").alias("games")
    )


def merge_example_counts(example_counts: DataFrame) -> DataFrame:
    """Sum example counts by ratings and label, dropping any extra grouping keys."""
    return example_counts.groupBy(*RATINGS, "label").agg(F.sum("games").alias("games"))


def split_at_random(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random `split` ('train' or 'test'). It depends on row order, so evaluate it once."""
    return df.withColumn("split", _assign_split(F.rand(seed)))


def split_by_game(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a deterministic `split` from a hash of `id` and the seed. Null ids go to 'train'."""
    sample_value = F.pmod(F.xxhash64(F.lit(seed), "id"), _HASH_BUCKETS) / _HASH_BUCKETS
    return df.withColumn(
        "split", _assign_split(F.when(F.col("id").isNotNull(), sample_value))
    )


def _assign_split(sample_value: Column) -> Column:
    return F.when(sample_value >= TRAIN_SHARE, "test").otherwise("train")

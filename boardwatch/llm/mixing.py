"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (raking) adjusts one weight per cell, or combination of classes,
until every margin meets its target. A weight is the sampling probability of that cell's documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import apply_in_chunks, find_run_offsets, split_text_batches
from boardwatch.llm.tables import BATCH_BYTES, materialize_compact, limit_arrow_batches
from boardwatch.llm.tokens import Tokenizer
from boardwatch.llm.words import NO_PUNCTUATION_TABLE, Words, count_per_text
from boardwatch.operators.joins import LookupJoin, fits_broadcast
from boardwatch.session import step_tables, materialize_as_parquet

_KEYWORD_BYTES = 6
_KEYWORD_BITS = 40

# Keep chunks small: counting words uses many times the memory of the input text.
_TOPIC_BYTES = 2**18

# Class labels for null and pooled values. Any other value is labelled with an "=" prefix.
_NULL, _OTHER, _NAMED = "null", "other", "="

_MAX_PASSES = 500
_MAX_WEIGHT = 1e100
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class MarginTarget:
    """Target token shares for one margin.

    Attributes:
        shares: Explicit shares for selected values. They must sum to at most 1.
        exponent: The other classes split the remainder in proportion to their token counts raised
            to this power: 1 preserves their proportions, and 0 makes them equal.
        max_classes: By default every value, including null, is its own class. To pool a long tail,
            set how many of the largest values stay separate, in addition to those in `shares`. The
            remaining values then share a single target.
    """

    shares: Mapping[str, float] | None = None
    exponent: float = 1.0
    max_classes: int | None = None

    def __post_init__(self):
        shares = list((self.shares or {}).values())
        if min(shares, default=0) < 0 or sum(shares) > 1 + 1e-9:
            raise ValueError("Shares must not be negative, nor add up to more than 1.")

    @property
    def class_shares(self) -> dict[str, float]:
        return {
            _NAMED + value: float(share) for value, share in (self.shares or {}).items()
        }

    def of_classes(self, classes: list[str], tokens: np.ndarray) -> np.ndarray:
        """Return each class's target share, redistributing the shares of classes with no tokens."""
        explicit = np.array(list(map(self.class_shares.get, classes)), float)
        free = np.where(
            np.isnan(explicit) & (tokens > 0), np.maximum(tokens, 1) ** self.exponent, 0
        )
        remainder = max(1 - sum(self.class_shares.values()), 0)
        shares = np.nan_to_num(explicit) * (tokens > 0) + remainder * free / (
            free.sum() or 1
        )
        return shares / (shares.sum() or 1)

    def of_table(self, classes: DataFrame, key: str) -> Column:
        """Compute `of_classes` on a materialized table of class labels (`key`) and `tokens`."""
        class_shares = self.class_shares
        has_tokens = F.col("tokens") > 0
        labels = F.lit(list(class_shares))
        shares = F.lit(list(class_shares.values()))
        explicit = F.map_from_arrays(
            labels.cast("array<string>"), shares.cast("array<double>")
        )
        explicit = F.try_element_at(explicit, F.col(key))
        fixed = F.zeroifnull(F.when(has_tokens, explicit))
        weight = F.pow(F.greatest("tokens", F.lit(1)), self.exponent)
        free = F.when(explicit.isNull() & has_tokens, weight).otherwise(0.0)
        fixed_sum, free_sum = classes.agg(
            *(F.zeroifnull(F.sum(x)) for x in (fixed, free))
        ).first()
        remainder = max(1 - sum(class_shares.values()), 0) if free_sum else 0
        return (fixed + remainder * free / (free_sum or 1)) / (
            fixed_sum + remainder or 1
        )


@dataclass(frozen=True, eq=False)
class Mixture:
    """Calibrated sampling probabilities. Draws are deterministic for a given `doc_id` and seed.

    Attributes:
        values: For each margin, the values that have their own class, or None if all do.
        cells: Each observed combination of classes (one column per margin) and its `probability`.
    """

    values: Mapping[str, list[str] | None]
    cells: DataFrame
    seed: int

    @classmethod
    def fit(
        cls,
        profile: DataFrame,
        targets: Mapping[str, MarginTarget],
        budget: float,
        seed: int = 0,
    ) -> Mixture:
        """Rake the `n_tokens` of all rows to the `targets`, which are keyed by column name.

        `budget` is the fraction of all tokens to sample. Sampling is without replacement, so a
        class that is too small for its target is kept in full. Null or negative token counts are
        treated as 0. When a target pools values, ties in size are broken alphabetically.

        Raking is distributed unless the measured size of the totals is within the broadcast limit.
        In that case the same algorithm runs on the driver, avoiding several shuffles per pass.
        """
        keys = _class_columns(targets)
        margins = [
            F.col(name).cast("string").alias(key) for name, key in zip(targets, keys)
        ]
        tokens = (
            F.sum(F.greatest(F.col("n_tokens"), F.lit(0)))
            .cast("double")
            .alias("tokens")
        )
        totals = materialize_compact(profile.groupBy(margins).agg(tokens))
        by_key = dict(zip(keys, targets.values()))
        values = [
            _select_class_values(totals, key, target) for key, target in by_key.items()
        ]
        classes = [
            _assign_class(F.col(key), unpooled).alias(key)
            for key, unpooled in zip(keys, values)
        ]
        cells = materialize_compact(
            totals.groupBy(classes).agg(F.sum("tokens").alias("tokens"))
        )
        rake_fn = _rake_in_memory if fits_broadcast(cells) else _rake_on_cluster
        return cls(dict(zip(targets, values)), rake_fn(cells, by_key, budget), seed)

    def decide(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `kept` columns, replacing any existing columns with those names."""
        flagged = self._decided(df.drop("probability", "kept"), {})
        return flagged.select("row.*", "probability", "kept")

    def sample(self, df: DataFrame, **margins: Column) -> DataFrame:
        """Return the sampled rows unchanged. `margins` supplies margin columns that `df` lacks."""
        return self._decided(df, margins).filter("kept").select("row.*")

    def _decided(self, df: DataFrame, margins: Mapping[str, Column]) -> DataFrame:
        """Look up each row's sampling probability and flag whether it is kept.

        Rows with the same id, including null, share a draw. Rows in unseen cells are never kept.
        """
        keys = _class_columns(self.values)
        classes = [
            _assign_class(margins.get(name, F.col(name)), unpooled).alias(key)
            for key, (name, unpooled) in zip(keys, self.values.items())
        ]
        draw = F.shiftrightunsigned(
            F.xxhash64(F.col("doc_id").cast("long"), F.lit(self.seed)), 11
        )
        df = df.select(
            F.struct("*").alias("row"), *classes, (draw / 2.0**53).alias("draw")
        )
        return (
            LookupJoin(df, keys, fits_broadcast(self.cells))
            .join(df, self.cells)
            .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("kept", F.col("draw") < F.col("probability"))
        )


def rake(
    sizes: np.ndarray,
    classes: np.ndarray,
    target_totals: list[np.ndarray],
    initial_weight: float,
    max_passes: int = _MAX_PASSES,
) -> np.ndarray:
    """Fit cell probabilities so class `c` of margin `m` has `target_totals[m][c]` expected tokens.

    Weights above 1 are treated as 1, and later passes shift the shortfall to the class's other
    cells. If the targets conflict, the last margin is matched most closely.
    """
    weights = np.full(len(sizes), float(initial_weight))
    for _ in range(max_passes):
        prev_probs = np.minimum(weights, 1)
        for margin, target in zip(classes, target_totals):
            expected = np.bincount(margin, sizes * np.minimum(weights, 1), len(target))
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            weights = np.minimum(weights * factors[margin], _MAX_WEIGHT)
        if np.allclose(np.minimum(weights, 1), prev_probs, rtol=_TOLERANCE, atol=0):
            break
    return np.minimum(weights, 1)


def profile_documents(
    docs: DataFrame, tokenizer: Tokenizer, num_topics: int
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `topic` (see `keyword_topic`) and `n_tokens` per row.

    Nulls and duplicate rows are passed through. A null or empty text has only the end-of-text
    token, and long texts are not truncated. Other columns are ignored.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            _, offsets = tokenizer.encode(batch["text"])
            yield (
                batch.drop_columns("text")
                .append_column("topic", _assign_topics(batch["text"], num_topics))
                .append_column("n_tokens", pa.array(np.diff(offsets)))
            )

    limit_arrow_batches(docs.sparkSession)
    string_columns = [F.col(name).cast("string") for name in ("source", "lang", "text")]
    return docs.select(F.col("doc_id").cast("long"), *string_columns).mapInArrow(
        profile_batches,
        "doc_id long, source string, lang string, topic long, n_tokens long",
    )


def keyword_topic(text: Column, num_topics: int) -> Column:
    """Return the hash bucket of a text's most frequent long word, or null if it has none.

    This is a proxy for corpora without topic labels, as texts on the same subject tend to share
    that word. Ties go to the word with the largest hash, which favours no class.
    """
    return F.arrow_udf(lambda texts: _assign_topics(texts, num_topics), "long")(
        text.cast("string")
    )


def _assign_topics(texts: pa.Array, num_topics: int) -> pa.Array:
    def assign_chunk_topics(chunk: pa.Array) -> pa.Array:
        words = Words(chunk, NO_PUNCTUATION_TABLE)
        is_long = words.ends - words.starts >= _KEYWORD_BYTES
        hashes = words.hashes[is_long] >> (64 - _KEYWORD_BITS)
        text_idx, keywords, counts = count_per_text(
            words.owners[is_long], hashes, _KEYWORD_BITS
        )
        offsets = find_run_offsets(text_idx)
        run_starts = offsets[:-1]
        max_counts = np.repeat(
            np.maximum.reduceat(counts, run_starts), np.diff(offsets)
        )
        top_keywords = np.maximum.reduceat(
            np.where(counts == max_counts, keywords, -1), run_starts
        )
        topics = np.full(len(chunk), -1)
        topics[text_idx[run_starts]] = top_keywords % num_topics
        return pa.array(topics, mask=topics < 0)

    return apply_in_chunks(assign_chunk_topics, texts, size=_TOPIC_BYTES)


def _rake_in_memory(
    cells: DataFrame, targets: Mapping[str, MarginTarget], budget: float
) -> DataFrame:
    table = cells.toArrow().sort_by([(key, "ascending") for key in targets])
    sizes = table["tokens"].to_numpy()
    classes = []
    target_totals = []
    for key, target in targets.items():
        encoded = table[key].combine_chunks().dictionary_encode()
        classes.append(encoded.indices.to_numpy().astype(np.int64))
        shares = target.of_classes(
            encoded.dictionary.to_pylist(), np.bincount(classes[-1], sizes)
        )
        target_totals.append(budget * sizes.sum() * shares)
    probabilities = pa.array(rake(sizes, np.array(classes), target_totals, budget))
    table = table.drop_columns("tokens").append_column("probability", probabilities)
    return cells.sparkSession.createDataFrame(table)


def _rake_on_cluster(
    cells: DataFrame, targets: Mapping[str, MarginTarget], budget: float
) -> DataFrame:
    """Run a distributed version of `rake`. Each cell stores its weight and its class targets."""
    token_budget = budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    joins = {}
    materialize_step = step_tables(cells.sparkSession)
    prob = F.least("weight", F.lit(1.0))
    weighted = cells.withColumn("weight", F.lit(float(budget)))
    for key, target in targets.items():
        classes = materialize_compact(
            cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
        )
        target_totals = classes.select(
            key, (token_budget * target.of_table(classes, key)).alias(f"{key}_goal")
        )
        joins[key] = LookupJoin(cells, [key], fits_broadcast(classes)).join
        weighted = joins[key](weighted, target_totals)
    for _ in range(_MAX_PASSES):
        weighted = weighted.withColumn("before", prob)
        for key, join in joins.items():
            expected = weighted.groupBy(key).agg(
                F.sum(F.col("tokens") * prob).alias("expected")
            )
            factor = F.coalesce(F.try_divide(f"{key}_goal", "expected"), F.lit(1.0))
            weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
            weighted = materialize_step(
                join(weighted, expected).withColumn("weight", weight).drop("expected")
            )
        if weighted.filter(
            F.abs(prob - F.col("before")) > _TOLERANCE * F.col("before")
        ).isEmpty():
            break
    return weighted.select(*targets, prob.alias("probability"))


def _class_columns(margins: Mapping) -> list[str]:
    return [f"class_{i}" for i in range(len(margins))]


def _select_class_values(
    totals: DataFrame, key: str, target: MarginTarget
) -> list[str] | None:
    """Return the largest values and those with explicit shares, or None if pooling is disabled."""
    if target.max_classes is None:
        return None
    by_value = (
        totals.dropna(subset=key).groupBy(key).agg(F.sum("tokens").alias("tokens"))
    )
    largest = by_value.orderBy(F.desc("tokens"), key).take(target.max_classes)
    return sorted({*(target.shares or {}), *(row[key] for row in largest)})


def _assign_class(column: Column, values: list[str] | None) -> Column:
    value = column.cast("string")
    label = F.coalesce(F.concat(F.lit(_NAMED), value), F.lit(_NULL))
    if values is None:
        return label
    return F.when(value.isNull() | value.isin(values), label).otherwise(_OTHER)

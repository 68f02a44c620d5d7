"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of n-grams: word unigrams and bigrams, and word-shape n-grams up
to length three. Shapes capture all caps, symbols and repetition in out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import (
    apply_in_chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from boardwatch.llm.tables import select_ids_and_texts
from boardwatch.llm.words import LOWER_CASE_TABLE, Words, hash_ngrams, count_per_text
from boardwatch.session import materialize_as_parquet

_HASH_BITS = 22
_WORD_RUNS = (1, 2)
_SHAPE_RUNS = (1, 2, 3)

# A margin of 1, where the hinge loss reaches zero, maps to a score of about 0.95.
_SCORE_SLOPE = 3.0

# Byte classes used in word shapes. All other bytes, including non-ASCII ones, are class 0.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
)
_SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~"
_KIND_OF_BYTE = np.zeros(256, np.uint64)
for _kind, _members in enumerate((*_BYTE_KINDS, _SYMBOLS), start=1):
    _KIND_OF_BYTE[list(_members)] = _kind


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model: a text's margin is `bias` plus the `weights` of its hashed `ngrams`."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1, where 0.5 or higher means good.

        Texts are never truncated. A null or empty text has no n-grams, so only the bias applies.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**_HASH_BITS, np.float32)
            weights[self.ngrams] = self.weights

            def score_chunk(texts: pa.Array) -> pa.Array:
                text_indices, ngrams = ngram_indicators(texts)
                margins = self.bias + np.bincount(
                    text_indices, weights[ngrams], len(texts)
                )
                return pa.array((1 + np.tanh(_SCORE_SLOPE / 2 * margins)) / 2)

            for texts in batches:
                yield apply_in_chunks(score_chunk, texts)

        return F.arrow_udf(score_batches, "double")(text.cast("string"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_doc_freq: int = 2,
    cost: float = 0.1,
) -> QualityModel:
    """Train a classifier on `docs` using `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

    Labels that are null, not 0 or 1, conflicting or unmatched to a document are ignored, as are
    rows without an id. Duplicate ids count once. Other columns are ignored. With no examples, every
    text scores 0.5; with examples of only one class, that class is always predicted.

    Args:
        max_examples: The maximum number of labelled documents to sample, by a hash of the id.
        min_doc_freq: The minimum number of examples an n-gram must occur in. N-grams from a single
            example would only cause overfitting. All others are used, so the hash space bounds the
            model size. One task holds the whole sample, at four bytes per n-gram.
        cost: The SVM's C parameter: the weight of the hinge loss relative to regularization.
    """
    examples = materialize_as_parquet(
        _sample_examples(select_ids_and_texts(docs), labels, max_examples)
    )
    num_examples, num_good = examples.agg(F.count("*"), F.count_if("is_good")).first()
    if num_good in (0, num_examples):
        return QualityModel(
            np.empty(0, int), np.empty(0), float(np.sign(2 * num_good - num_examples))
        )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, weights, bias = _fit_weights(batches, min_doc_freq, cost)
        yield pa.record_batch(
            {
                "ngrams": to_binary_array(ngrams),
                "weights": to_binary_array(weights),
                "bias": [bias],
            }
        )

    fitted = examples.coalesce(1).mapInArrow(
        fit, "ngrams binary, weights binary, bias double"
    )
    [(ngrams, weights, bias)] = fitted.collect()
    return QualityModel(
        np.frombuffer(ngrams, np.int32), np.frombuffer(weights, np.float32), bias
    )


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs in sorted order."""
    words = Words(texts, LOWER_CASE_TABLE)
    text_indices, ngrams = [], []
    for hashes, ngram_sizes in (
        (words.hashes, _WORD_RUNS),
        (_hash_word_shapes(words), _SHAPE_RUNS),
    ):
        for n in ngram_sizes:
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - n + 1, 0)
            )
            text_indices.append(words.owners[starts])
            ngrams.append(hash_ngrams(hashes, starts, n) >> (64 - _HASH_BITS))
    return count_per_text(
        np.concatenate(text_indices), np.concatenate(ngrams), _HASH_BITS
    )[:2]


def log_count_ratios(good_counts: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's log-count ratio of good to bad texts, with add-one smoothing."""
    good, bad = good_counts + 1.0, bad_counts + 1.0
    return np.log((good / good.sum()) / (bad / bad.sum()))


def fit_svm(
    rows: list[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM's weights and bias by dual coordinate descent (Hsieh et al., 2008).

    Example `i` has value `scales[j]` for each feature `j` in `rows[i]`, and 1 for the bias term.
    Examples far beyond the margin are checked only on every tenth pass and to confirm convergence.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active_set = all_indices = np.arange(len(rows))
    for epoch in range(1, max_passes + 1):
        max_violation = 0.0
        for i in rng.permutation(active_set):
            features = rows[i].astype(np.intp)
            sign = signs[i]
            dual = duals[i]
            values = scales[features]
            gradient = sign * (weights[features] @ values + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            duals[i] = min(max(dual - gradient / (values @ values + 1), 0), cost)
            step = (duals[i] - dual) * sign
            weights[features] += step * values
            bias += step
        has_converged = max_violation < tolerance
        if has_converged and active_set is all_indices:
            break
        active_set = (
            all_indices if has_converged or epoch % 10 == 0 else np.flatnonzero(duals)
        )
    return weights, float(bias)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last two byte classes, and whether it repeats the previous word."""
    shapes = np.zeros(len(words.starts), np.uint64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 3 | _KIND_OF_BYTE[words.raw[positions]]
    return mix64(shapes)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents as `doc_id`, `is_good` and `ngrams`."""

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        text_indices, ngrams = ngram_indicators(texts)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, ngrams.astype(np.int32))

    ngrams_udf = F.arrow_udf(
        lambda texts: apply_in_chunks(extract_ngrams, texts), "array<int>"
    )
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), "label")
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            (F.min("label") == 1).alias("is_good"),
            (F.max("label") == 0).alias("is_bad"),
        )
        .filter(F.col("is_good") | F.col("is_bad"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "is_good", ngrams_udf("text").alias("ngrams"))
        .groupBy("doc_id", "is_good")
        .agg(F.max("ngrams").alias("ngrams"))
    )


def _fit_weights(
    batches: Iterator[pa.RecordBatch], min_doc_freq: int, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the whole sample and return the nonzero-weight n-grams, their weights and the bias."""
    examples = {}
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for doc_id, is_good, doc_ngrams in zip(
            batch["doc_id"], batch["is_good"], batch["ngrams"]
        ):
            label = int(is_good.as_py())
            row = doc_ngrams.values.to_numpy().copy()
            examples[doc_id.as_py()] = label, row
            counts[label, row] += 1
    in_vocab = counts[0] + counts[1] >= min_doc_freq
    feature_indices = np.cumsum(in_vocab, dtype=np.int32) - 1
    rows = []
    signs = []
    for label, row in map(examples.pop, sorted(examples)):
        rows.append(feature_indices[row[in_vocab[row]]])
        signs.append(2.0 * label - 1)
    ratios = log_count_ratios(counts[1][in_vocab], counts[0][in_vocab])
    weights, bias = fit_svm(rows, np.array(signs), ratios, cost)
    nonzero = np.flatnonzero(weights)
    ngrams = np.flatnonzero(in_vocab)[nonzero].astype(np.int32)
    return ngrams, (weights[nonzero] * ratios[nonzero]).astype(np.float32), bias

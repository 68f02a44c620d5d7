"""Exact and near-duplicate line removal across a corpus.

Lines are normalised by lowercasing, mapping every digit to 0, and collapsing each run of ASCII
punctuation and whitespace to one space. Two normalised lines are linked if their edit similarity
meets the threshold. Candidate filters avoid most comparisons and have no false negatives. Only the
first occurrence in each connected component is kept.

Similar pairs are never enumerated, since their number is quadratic in the cluster size. Instead,
lines that share a bucket and have compatible sketches are merged into candidate components
("families"), so that no link crosses families. The text is then shuffled by family, and edit
distance verification splits each family into its final components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardwatch.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
    to_binary_array,
)
from boardwatch.llm.components import components, with_components, with_component_min
from boardwatch.llm.edit_distance import are_similar
from boardwatch.llm.line_links import LineSketches, sketch, find_spanning_links
from boardwatch.llm.line_prefixes import (
    FrequencyCounter,
    compute_digests,
    shared_buckets,
    merge_counts,
)
from boardwatch.llm.tables import (
    ROW_KEY,
    materialize_compact,
    select_ids_and_texts,
    join_lookup,
    row_key_columns,
)
from boardwatch.llm.words import NO_PUNCTUATION_TABLE, Words, count_per_text
from boardwatch.session import passing_shuffles, passing_tables, materialize_as_parquet

_NORMALIZATION_TABLE = NO_PUNCTUATION_TABLE.translate(
    bytes.maketrans(b"123456789", b"0" * 9)
)
_FEATURE_BITS = 36

# Keys identifying a line's location and, through two hashes, its normalised form.
_LINE_KEY = [*ROW_KEY, "line"]
_FINGERPRINT_KEY = ["simhash", "digest"]

# One scan emits two row types: line fingerprints, and per-task frequencies (`part`, `counts`).
_FINGERPRINT_SCHEMA = pa.schema(
    dict.fromkeys([*ROW_KEY, *_FINGERPRINT_KEY, "size"], pa.int64())
    | {
        "line": pa.int32(),
        "sketch": pa.binary(),
        "part": pa.int32(),
        "counts": pa.binary(),
    }
)

# Sketch bits per word. Coarse sketches are shuffled; fine ones are computed locally from the text.
_COARSE_BITS = 3
_FINE_BITS = 12

# Target bucket members and words per task. Families larger than one block are split.
_MEMBERS_PER_TASK = 200_000
_BLOCK_WORDS = 400_000

# Maximum number of 64-bit rows in the Bloom filter that prunes lines before a shuffle.
_BLOOM_FILTER_ROWS = 2**19


def remove_repeated_lines(docs: DataFrame, *, min_percent: int = 80) -> DataFrame:
    """Remove duplicate lines from each row's `text` and add `n_lines` and `n_removed`.

    Lines are split on line feeds. The first occurrence, ordered by `doc_id` and then line number,
    is kept. Lines without a letter or digit are always kept, and long lines are compared in full.

    Null text stays null and has no lines; empty text has one blank line. Null ids sort last. Rows
    with the same id are ordered by text hash, and rows with the same id and text are treated as one
    document and get the same result. Other columns are passed through, except that existing
    `n_lines` and `n_removed` columns are replaced. Empty input returns no rows.

    Args:
        min_percent: Minimum edit similarity for linking two lines, as a percentage from 1 to 100.
            Similarity is one minus the number of word insertions, deletions and substitutions
            divided by the longer line's word count.
    """
    duplicates = find_repeated_lines(docs, min_percent)
    line_numbers = F.concat_ws(",", F.collect_set("line").cast("array<string>")).alias(
        "numbers"
    )
    keyed_docs = docs.drop("n_lines", "n_removed").select(
        *row_key_columns(), F.struct("*").alias("row")
    )
    annotated_docs = join_lookup(
        keyed_docs, duplicates.groupBy(*ROW_KEY).agg(line_numbers), ROW_KEY, "left"
    ).select(
        "row",
        F.split(F.col("row.text").cast("string"), "\n").alias("lines"),
        F.split("numbers", ",").cast("array<int>").alias("removed"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    return annotated_docs.select(
        F.col("row").withField("text", text).alias("row"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
    ).select("row.*", "n_lines", "n_removed")


def find_repeated_lines(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return the `ROW_KEY` and zero-based `line` of all but each component's first occurrence."""
    if not 0 < min_percent <= 100:
        raise ValueError("The least similarity must be from 1 to 100 percent.")
    texts = select_ids_and_texts(docs).select(
        *row_key_columns(), F.make_valid_utf8("text").alias("text")
    )
    with passing_shuffles(docs.sparkSession), passing_tables(
        docs.sparkSession
    ) as materialize:
        return materialize_as_parquet(_find_duplicates(texts, min_percent, materialize))


def _find_duplicates(
    texts: DataFrame, min_percent: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    fingerprint_fn = partial(_fingerprint_lines, min_percent=min_percent)
    scan_output = materialize(
        texts.mapInArrow(fingerprint_fn, from_arrow_schema(_FINGERPRINT_SCHEMA))
    )
    counts = merge_counts(
        scan_output.select("part", "counts").where(F.col("part").isNotNull())
    )
    buckets = materialize(
        shared_buckets(texts.select("text"), _iter_line_words, counts, min_percent)
    )

    lines = scan_output.where(F.col("line").isNotNull())
    first_occurrence = F.min(F.struct(*_LINE_KEY)).alias("first")
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "sketch")]
    forms = lines.groupBy(*_FINGERPRINT_KEY).agg(
        first_occurrence, F.count("*").alias("n"), *sketch_aggs
    )
    forms = materialize(forms.withColumn("node", F.monotonically_increasing_id()))
    is_duplicate = F.struct(*_LINE_KEY) != F.col("first")
    repeated_forms = forms.where(F.col("n") > 1).select(*_FINGERPRINT_KEY, "first")
    exact_duplicates = lines.join(repeated_forms, _FINGERPRINT_KEY).where(is_duplicate)

    families = _families(buckets, forms, min_percent)
    candidates = materialize_compact(
        forms.select("node", "first", "size").join(families, "node")
    )
    verified_components = _find_verified_components(
        materialize(_with_text(candidates, texts)), min_percent
    )
    variants = with_component_min(
        candidates.select("node", "first"), verified_components, "first"
    )
    near_duplicates = variants.where(F.col("first") != F.col("least")).select("first.*")
    return exact_duplicates.select(*_LINE_KEY).union(near_duplicates)


def normalize_words(lines: pa.Array) -> Words:
    return Words(pc.utf8_lower(lines), _NORMALIZATION_TABLE)


def compute_simhashes(words: Words) -> np.ndarray:
    """Return each line's SimHash over its distinct words, skipping lines without words."""
    return _majority_vote_bits(*_count_distinct_words(words)[:2])


def _count_distinct_words(words: Words) -> tuple[np.ndarray, ...]:
    return count_per_text(
        words.owners, words.hashes >> (64 - _FEATURE_BITS), _FEATURE_BITS
    )


def _majority_vote_bits(line_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
    features, line_offsets = mix64(features.view(np.uint64)), find_run_offsets(
        line_indices
    )
    # Eight one-byte counters are summed at once, so cap chunks at 255 words to avoid overflow.
    counts = np.diff(line_offsets)
    chunk_counts = -(-counts // 255)
    chunk_starts = np.repeat(line_offsets[:-1], chunk_counts) + 255 * concat_ranges(
        0, chunk_counts
    )
    lanes = [
        np.add.reduceat(features >> bit & 0x0101010101010101, chunk_starts)
        for bit in range(8)
    ]
    counters = np.stack(lanes, axis=1).view(np.uint8)
    votes = np.add.reduceat(
        counters, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int32
    )
    return np.packbits(2 * votes > counts[:, None], axis=1).view(np.int64).ravel()


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    frequency_counter = FrequencyCounter(min_percent)
    for batch in split_text_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        words = normalize_words(doc_lines.flatten())
        doc_offsets = doc_lines.offsets.to_numpy()
        frequency_counter.add(words)
        line_indices = np.flatnonzero(words.counts)
        doc_indices = offsets_to_parent_indices(doc_offsets)[line_indices]
        feature_lines, features, feature_counts = _count_distinct_words(words)
        columns = {
            "line": (line_indices - doc_offsets[doc_indices]).astype(np.int32),
            "simhash": _majority_vote_bits(feature_lines, features),
            "digest": compute_digests(words)[line_indices],
            "size": words.counts[line_indices],
            "sketch": to_binary_array(
                *sketch(words.counts, features, feature_counts, _COARSE_BITS)
            ).take(line_indices),
            "part": pa.nulls(len(line_indices), pa.int32()),
            "counts": pa.nulls(len(line_indices), pa.binary()),
        } | {name: batch[name].take(doc_indices) for name in ROW_KEY}
        yield pa.record_batch(columns, schema=_FINGERPRINT_SCHEMA)
    yield pa.RecordBatch.from_pylist(frequency_counter.parts(), _FINGERPRINT_SCHEMA)


def _iter_line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in split_text_batches(batches):
        yield normalize_words(pc.split_pattern(batch["text"], "\n").flatten())


def _families(buckets: DataFrame, forms: DataFrame, min_percent: int) -> DataFrame:
    """Return each candidate `node` with a `family` id shared by all its potential matches."""

    def find_candidate_links(members: pa.Table) -> pa.Table:
        sketches = LineSketches(
            members["size"].to_numpy(), *from_binary_array(members["sketch"], np.uint64)
        )
        return find_spanning_links(
            members, sketches, members["reach"].to_numpy(), min_percent
        )

    members = (
        buckets.repartition("digest")
        .groupBy("digest", "bucket")
        .agg(F.max("reach").alias("reach"))
        .join(forms.hint("merge"), "digest")
        .select(F.col("bucket").alias("group"), "node", "reach", "size", "sketch")
    )
    links = _find_links_per_group(
        members, buckets.count() / _MEMBERS_PER_TASK, find_candidate_links
    )
    return components(materialize_as_parquet(links.distinct())).toDF("node", "family")


def _with_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the materialised `candidates` to the `text` of their `first` occurrence.

    A bounded-size Bloom filter is applied before the join so few non-matching lines are shuffled.
    """
    candidate_keys = candidates.select("node", "family", "size", "first.*")
    slot = F.pmod(F.xxhash64(*_LINE_KEY), F.lit(64 * _BLOOM_FILTER_ROWS))
    cell = F.shiftright("slot", 6)
    bit_mask = F.expr("shiftleft(1L, int(slot % 64))")
    bloom_filter = candidate_keys.select(slot.alias("slot")).groupBy(cell.alias("cell"))
    bloom_filter = bloom_filter.agg(F.bit_or(bit_mask).alias("bits"))
    lines = (
        texts.select(
            *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line", "text")
        )
        .withColumn("slot", slot)
        .join(
            F.broadcast(bloom_filter),
            (cell == F.col("cell")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        )
    )
    return lines.join(candidate_keys.hint("shuffle_hash"), _LINE_KEY).select(
        "node", "family", "size", "text"
    )


def _find_verified_components(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected components of all verified links among the materialised `candidates`.

    Most families fit in one block. Larger families are first linked within each block. Lines
    outside the largest component are then compared with the rest of the family, one block pair at
    a time.
    """
    family_sizes = candidates.groupBy("family").agg(
        _count_blocks(F.sum("size")).alias("blocks")
    )
    large_families = materialize_compact(family_sizes.where(F.col("blocks") > 1))
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    partitioned = candidates.join(large_families, "family", "left").withColumn(
        "group", F.xxhash64("family", block)
    )
    links = _find_verified_links(partitioned, min_percent)
    initial_components = components(links)
    if large_families.isEmpty():
        return initial_components
    large_family_lines = with_components(
        candidates.join(large_families, "family", "left_semi"), initial_components
    )
    # Rehash into new blocks to merge clusters that the first block assignment split.
    block = F.pmod(F.xxhash64("node", "family"), F.col("blocks"))
    partitioned = large_family_lines.join(large_families, "family").withColumn(
        "group", F.xxhash64("family", block)
    )
    links = links.union(
        _find_verified_links(
            partitioned.withColumn("node", F.col("component")), min_percent
        )
    )
    large_family_lines = with_components(
        large_family_lines.drop("component"), components(links)
    )
    return components(
        links.union(
            _find_verified_links(_build_block_pairs(large_family_lines), min_percent)
        )
    )


def _build_block_pairs(lines: DataFrame) -> DataFrame:
    """Build a `group` per block pair in a family, skipping pairs within its largest `component`."""
    component_sizes = lines.groupBy("family", "component").agg(
        F.sum("size").alias("words")
    )
    block_counts = component_sizes.groupBy("family").agg(
        F.max_by("component", "words").alias("largest"),
        _count_blocks(F.max("words")).alias("inner"),
        _count_blocks(F.sum("words") - F.max("words")).alias("outer"),
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    group_key = F.xxhash64(
        "family", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lines.join(materialize_compact(block_counts.where(n_outer > 0)), "family")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .where(F.col("block") != F.col("partner"))
        .select(
            group_key.alias("group"), F.col("component").alias("node"), "size", "text"
        )
    )


def _count_blocks(word_count: Column) -> Column:
    return F.ceil(word_count / _BLOCK_WORDS)


def _find_verified_links(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return materialised links connecting the nodes of all similar texts within each `group`."""

    def verify_links(members: pa.Table) -> pa.Table:
        tokens, sketch_chunks = [], []
        for batch in split_text_batches(members.to_batches()):
            words = normalize_words(batch["text"])
            tokens.append(pc.split_pattern(to_binary_array(*words.joined()), " "))
            _, features, feature_counts = _count_distinct_words(words)
            sketch_chunks.append(
                to_binary_array(
                    *sketch(words.counts, features, feature_counts, _FINE_BITS)
                )
            )
        tokens = pa.concat_arrays(tokens)
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
        sketches = LineSketches(
            np.diff(offsets),
            *from_binary_array(pa.chunked_array(sketch_chunks), np.uint64),
        )
        verify_pairs = partial(are_similar, token_ids, offsets, min_percent=min_percent)
        max_match_sizes = 100 * sketches.sizes // min_percent
        return find_spanning_links(
            members, sketches, max_match_sizes, min_percent, verify_pairs
        )

    min_tasks = (lines.agg(F.sum("size")).first()[0] or 0) / _BLOCK_WORDS
    return materialize_compact(
        _find_links_per_group(
            lines.select("group", "node", "text"), min_tasks, verify_links
        )
    )


def _find_links_per_group(
    members: DataFrame, min_tasks: float, links: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Partition whole groups across at least `min_tasks` tasks and apply `links` to each task."""
    n_tasks = max(
        math.ceil(min_tasks), 2 * members.sparkSession.sparkContext.defaultParallelism
    )
    by_task = members.withColumn("task", F.pmod("group", F.lit(n_tasks))).groupBy(
        "task"
    )
    return by_task.applyInArrow(links, "src long, dst long")

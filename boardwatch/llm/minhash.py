"""Near-duplicate document detection with circulant MinHash (Li and Li, 2021).

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose signatures match on a band share an LSH bucket. Each node is compared with the hubs
   of its buckets using the full shingle sets.
3. If a bucket still spans multiple components, a prefix filter finds every pair of those nodes that
   could meet the threshold, and these pairs are verified too. Bucket sizes therefore need no cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm import blocks
from boardwatch.llm.arrays import (
    apply_in_chunks,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
    split_text_batches,
)
from boardwatch.llm.candidates import (
    find_remaining_pairs,
    filter_unresolved_buckets,
    pair_with_hubs,
)
from boardwatch.llm.components import (
    components,
    numbered,
    with_components,
    with_component_min,
)
from boardwatch.llm.tables import (
    NO_ID,
    ROW_KEY,
    filter_by_row_keys,
    materialize_compact,
    select_ids_and_texts,
    join_lookup,
    row_key_columns,
)
from boardwatch.llm.words import LOWER_CASE_TABLE, Words, hash_ngrams, position_weights
from boardwatch.operators.joins import LookupJoin
from boardwatch.session import materialize_as_parquet

# Odd multipliers for two permutations of the 32-bit integers: multiply, XOR-fold, multiply.
_INITIAL_FACTORS = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)
_SHIFTED_FACTORS = np.array([0x7FEB352D, 0x846CA68B], np.uint32)

# Keep batches small enough that their shingles stay in the CPU cache across all passes.
_SKETCH_BYTES = 2**18

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_SKETCH_SCHEMA = """known_id long, text_hash long, size long, digest_low long, digest_high long,
               buckets array<long>"""


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold `t` shares no band with probability `(1 - t**rows)**bands`. By
    default that is two in a million, and five in a billion at a similarity of 0.8.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        min_percent: The minimum Jaccard similarity required to link documents, in percent.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = Words(texts, LOWER_CASE_TABLE)
        width = self.shingle_words
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts + padding - width + 1, 0)
        hashes = hash_ngrams(
            padded,
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts),
            width,
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct = find_run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
        return hashes[distinct], np.searchsorted(distinct, offsets)

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set.

        Coordinate k is the minimum of `pi(sigma(x) - k)` over the set's elements x. `sigma` is
        applied once to remove any structure in the input. `pi`, circularly shifted by one position
        per coordinate, replaces the independent permutations of classical MinHash.
        """
        first_factor, second_factor = _SHIFTED_FACTORS
        scaled = _fold_hashes(
            shingles.astype(np.uint32) * _INITIAL_FACTORS[0], _INITIAL_FACTORS[1]
        )
        scaled *= first_factor
        signatures = np.empty((self.bands * self.rows, len(starts)), np.uint32)
        for coordinate in signatures:
            np.minimum.reduceat(
                _fold_hashes(scaled, second_factor), starts, out=coordinate
            )
            # Advance the circular shift, with the first multiplication of `pi` already applied.
            scaled -= first_factor
        return signatures

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with its shingle set's size, 128-bit digest and one bucket per band."""
        weights = position_weights(self.bands * self.rows)[:, None]
        for batch in split_text_batches(batches, _SKETCH_BYTES):
            shingles, offsets = self.shingles(batch["text"])
            sizes = np.diff(offsets)
            signatures = self.signatures(shingles, offsets[:-1][sizes > 0]) * weights
            buckets = (
                signatures.reshape(self.bands, self.rows, -1).sum(axis=1).T.ravel()
            )
            columns = {
                "size": sizes,
                "digest_low": sums(shingles, offsets).view(np.int64),
                "digest_high": sums(mix64(shingles), offsets).view(np.int64),
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_offsets(self.bands * (sizes > 0)), buckets.view(np.int64)
                ),
            }
            yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)

    def are_similar(self, texts: pa.Array, others: pa.Array) -> pa.Array:
        sets = [
            np.split(flat, ends[1:-1])
            for flat, ends in map(self.shingles, (texts, others))
        ]
        matches = []
        for left, right in zip(*sets):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            matches.append(
                100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)
            )
        return pa.array(matches, pa.bool_())


def _fold_hashes(values: np.ndarray, factor: np.uint32) -> np.ndarray:
    folded = values >> 16
    folded ^= values
    folded *= factor
    return folded


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components by the similarity of their word shingle sets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    forms a single shingle. Long texts are not truncated.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    component), `kept` (whether that is the row's own id) and the row key (`known_id`, `text_hash`).

    Null texts and texts without words are never linked. Matching uses only the text, so rows that
    share an id may belong to different components, and are all kept if that id is a component's
    smallest. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    docs = select_ids_and_texts(docs)
    sketches = materialize_as_parquet(
        docs.select(*row_key_columns(), "text").mapInArrow(
            minhash.sketch, _SKETCH_SCHEMA
        )
    )
    nodes = numbered(
        sketches.filter(F.col("size") > 0)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(F.struct(*ROW_KEY, "buckets")).alias("first"))
        .select(*_DIGEST_COLUMNS, "first.*")
    )
    bucket_members = pair_with_hubs(
        nodes.select("node", F.explode("buckets").alias("bucket"))
    )
    nodes = nodes.drop("buckets")

    hub_pairs = materialize_compact(
        bucket_members.select("node", "hub").distinct().toDF("src", "dst")
    )
    links = _verify_pairs(hub_pairs, docs, nodes, minhash)
    groups = components(links)
    unresolved = filter_unresolved_buckets(
        materialize_compact(with_components(bucket_members.drop("hub"), groups))
    )
    if not unresolved.isEmpty():
        prefixes = _build_prefix_buckets(
            _fetch_node_texts(unresolved, docs, nodes), minhash
        )
        pairs = find_remaining_pairs(
            materialize_compact(with_components(prefixes, groups))
        )
        if not pairs.isEmpty():
            groups = components(links.union(_verify_pairs(pairs, docs, nodes, minhash)))

    linked = with_component_min(
        nodes.select("node", "known_id"), groups, "known_id"
    ).drop("known_id")
    min_id = F.coalesce("least", "known_id")
    by_digest = nodes.join(linked, "node", "left").select(
        *_DIGEST_COLUMNS, min_id.alias("least")
    )
    return sketches.join(
        materialize_compact(by_digest), _DIGEST_COLUMNS, "left"
    ).select(
        F.nullif("known_id", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(min_id, F.lit(NO_ID)).alias("component_id"),
        (min_id == F.col("known_id")).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    return filter_by_row_keys(
        docs, find_near_duplicates(docs, minhash).filter(~F.col("kept")), "left_anti"
    )


def _fetch_node_texts(
    requested_nodes: DataFrame, docs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each distinct requested `node` with a representative `text` for its shingle set."""
    keys = nodes.join(requested_nodes.select("node").distinct(), "node").select(
        "node", *ROW_KEY
    )
    texts = join_lookup(docs.select(*row_key_columns(), "text"), keys, ROW_KEY, "inner")
    return texts.select("node", "text").dropDuplicates(["node"])


def _verify_pairs(
    pairs: DataFrame, docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter materialized node `pairs` by the exact Jaccard similarity of their shingle sets."""
    texts = _fetch_node_texts(
        pairs.select(F.explode(F.array("src", "dst")).alias("node")), docs, nodes
    )
    text_pairs = LookupJoin(pairs, ["dst"], broadcast=False).join(
        pairs.join(texts.toDF("src", "text"), "src"),
        texts.toDF("dst", "other"),
        "inner",
    )
    are_similar = F.arrow_udf(
        lambda *texts: apply_in_chunks(minhash.are_similar, *texts), "boolean"
    )
    return materialize_compact(
        text_pairs.filter(are_similar("text", "other")).select("src", "dst")
    )


def _build_prefix_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's rarest shingles as buckets for `find_remaining_pairs`.

    With shingles sorted by frequency across these texts, the prefixes of two similar sets must
    share a shingle. Its position bounds the size of the matching set. Common passages sort last,
    so they only produce candidates among texts that contain little else.
    """
    by_block, num_buckets = blocks.partition_into_blocks(texts, blocks.BLOCK_BYTES)
    min_percent = minhash.min_percent

    def count_shingles(block_key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = np.unique(minhash.shingles(table["text"])[0], return_counts=True)
        return blocks.pack_messages(
            block_key[0].as_py(), keys % num_buckets, keys, counts
        )

    def select_prefixes(
        block_key: tuple, table: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        shingles, offsets = minhash.shingles(table["text"])
        keys, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        frequencies = blocks.resolve_global_values(global_counts, keys, counts)[inverse]
        text_idx = offsets_to_parent_indices(offsets)
        order = np.lexsort((frequencies, text_idx))
        sizes = np.diff(offsets)[text_idx]
        remaining = offsets[text_idx + 1] - np.arange(len(text_idx))
        prefix = np.flatnonzero(
            (100 * remaining >= min_percent * sizes) & (frequencies[order] > 1)
        )
        return pa.table(
            {
                "bucket": shingles[order[prefix]].view(np.int64),
                "node": table["node"].take(text_idx[prefix]),
                "size": sizes[prefix],
                "reach": remaining[prefix] * (100 + min_percent) // min_percent
                - sizes[prefix],
            }
        )

    totals = blocks.aggregate_shared_keys(
        by_block.applyInArrow(count_shingles, blocks.MESSAGE_SCHEMA), np.uint64, np.add
    )
    cogrouped = by_block.cogroup(totals.groupBy("receiver"))
    return cogrouped.applyInArrow(
        select_prefixes, "bucket long, node long, size long, reach long"
    )

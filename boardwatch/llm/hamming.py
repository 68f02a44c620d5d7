"""Link 64-bit fingerprints within a small Hamming distance using the pigeonhole principle.

If two fingerprints differ in at most `d` bits, at least one of any `d + 1` disjoint bit blocks is
identical. Fingerprints are therefore bucketed by each block's value. The same argument holds for
the remaining bits, so oversized buckets are split recursively: across tasks, then within each task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import concat_ranges, find_run_offsets, slice_by_budget, sums
from boardwatch.llm.components import Forest
from boardwatch.operators.joins import lookup
from boardwatch.session import materialize_as_parquet

BUCKET_ROWS = 200_000

# Up to these limits, comparing a bucket's members pairwise is cheaper than splitting the bucket.
_COMPARISONS_PER_BATCH = 2**19
_COMPARISONS_PER_MEMBER = 64


def find_spanning_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return enough (`src`, `dst`) pairs within `max_distance` bits to connect all such pairs.

    `fingerprints` is a materialised table of `node` and distinct `simhash` values. Each task emits
    only a spanning forest, so a cluster of similar fingerprints yields about one pair per member.
    """
    entries = fingerprints.select(
        "node", "simhash", F.lit(0).cast("long").alias("mask")
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    is_oversized = F.col("count") > max(max_bucket_rows, 2**max_distance)
    oversized_masks = F.collect_set(F.when(is_oversized, F.col("mask")))
    masks, pair_dfs = [0], []
    while masks:
        refined_masks = [
            F.lit(refine_masks(mask, max_distance)).cast("array<long>")
            for mask in masks
        ]
        refinement_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*refined_masks)
        )
        entries = entries.withColumn("mask", F.explode(refinement_map[F.col("mask")]))
        entries = entries.withColumn("bits", F.col("simhash").bitwiseAND(F.col("mask")))
        bucket_sizes = entries.groupBy("mask", "bits").count()
        total_rows, masks = bucket_sizes.agg(F.sum("count"), oversized_masks).first()
        searchable_entries = entries
        if masks:
            oversized_buckets = materialize_as_parquet(
                bucket_sizes.filter(is_oversized).drop("count")
            )
            searchable_entries = lookup(
                entries, oversized_buckets, ["mask", "bits"], "left_anti"
            )
            entries = materialize_as_parquet(
                lookup(entries, oversized_buckets, ["mask", "bits"], "left_semi")
            )
        n_tasks = max(math.ceil((total_rows or 0) / BUCKET_ROWS), parallelism)
        task = F.pmod(F.xxhash64("mask", "bits"), F.lit(n_tasks)).alias("task")
        by_task = searchable_entries.select(task, "node", "simhash", "mask").groupBy(
            "task"
        )
        pair_dfs.append(
            by_task.applyInArrow(
                lambda table: _search_pairs(table, max_distance), "src long, dst long"
            )
        )
    return reduce(DataFrame.union, pair_dfs).distinct()


def refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return `mask` ORed with each of `max_distance + 1` blocks of unset bits, as signed ints."""
    bits = np.int64(1) << np.arange(64)
    unset_bits = bits[bits & mask == 0]
    return [
        mask | int(block.sum())
        for block in np.array_split(unset_bits, max_distance + 1)
    ]


def _search_pairs(entries: pa.Table, max_distance: int) -> pa.Table:
    fingerprints, first_indices, members = np.unique(
        entries["simhash"].to_numpy(), True, True
    )
    nodes = entries["node"].to_numpy()[first_indices]
    masks = entries["mask"].to_numpy()
    forest = Forest(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    stack = [(members[masks == mask], mask) for mask in np.unique(masks).tolist()]
    while stack:
        members, mask = stack.pop()
        members = members[
            np.lexsort((forest.roots[members], fingerprints[members] & mask))
        ]
        values = fingerprints[members]
        bucket_offsets = find_run_offsets(values & mask)
        tree_offsets = find_run_offsets(values & mask, forest.roots[members])
        # Compare each member only with members of later union-find trees in the same bucket.
        candidate_starts = np.repeat(tree_offsets[1:], np.diff(tree_offsets))
        candidate_counts = (
            np.repeat(bucket_offsets[1:], np.diff(bucket_offsets)) - candidate_starts
        )
        if (
            candidate_counts.sum()
            > _COMPARISONS_PER_BATCH + _COMPARISONS_PER_MEMBER * len(members)
        ):
            unresolved = members[
                np.repeat(
                    sums(candidate_counts, bucket_offsets) > 0, np.diff(bucket_offsets)
                )
            ]
            stack += [
                (unresolved, refined_mask)
                for refined_mask in refine_masks(mask, max_distance)
            ]
            continue
        for chunk in slice_by_budget(candidate_counts, 2**16):
            right_indices = concat_ranges(
                candidate_starts[chunk], candidate_counts[chunk]
            )
            differing_bits = (
                np.repeat(values[chunk], candidate_counts[chunk])
                ^ values[right_indices]
            )
            matches = np.flatnonzero(
                np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance
            )
            left_indices = chunk.start + np.searchsorted(
                np.cumsum(candidate_counts[chunk]), matches, side="right"
            )
            edges = members[np.stack([left_indices, right_indices[matches]])]
            pairs.append(nodes[edges[:, forest.link(*edges)]])
    edges = np.hstack(pairs)
    return pa.table({"src": edges.max(axis=0), "dst": edges.min(axis=0)})

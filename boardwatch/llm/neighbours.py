"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

An index is a table with one row of flat arrays per shard, so it can be stored and read like any
other table. Each block of queries is run against every shard, and the top results are merged.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm import hnsw
from boardwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from boardwatch.llm.vectors import (
    as_matrix,
    to_unit_vectors,
    select_ids_and_vectors,
    to_scaled_float64,
    l2_norms,
    to_single_row,
)
from boardwatch.operators.picks import top_n_per_key

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

_QUERIES_PER_BATCH = 256


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    max_links: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Index all valid rows, hash-partitioned by id into shards of about `shard_rows` rows.

    Within a shard, identical vectors share one graph node that lists all their ids. Heavily
    duplicated vectors therefore neither skew a shard nor degrade its graph.

    A row is skipped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Duplicate rows count once, and each vector dimension gets its own
    shards. Other columns are ignored, and an empty table produces an empty index.

    Returns:
        Per shard: `dimension`, `shard`, the nodes' `vectors`, their `ids` with `id_offsets`, and
        the graph as `layer_sizes` and `neighbours` (`2 * max_links` per node and layer, padded
        with -1).
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        vectors, ids, id_offsets = _points(
            as_matrix(rows["embedding"]), rows["vec_id"].to_numpy()
        )
        layers = hnsw.build_layers(to_unit_vectors(vectors), max_links, beam)
        arrays = to_single_row(
            vectors=vectors,
            ids=ids,
            id_offsets=id_offsets,
            layer_sizes=np.array([len(layer) for layer in layers]),
            neighbours=np.vstack(layers),
        )
        return pa.table(
            {"dimension": rows["dimension"][:1], "shard": rows["part"][:1]} | arrays
        )

    rows, _ = _assign_partitions(
        select_ids_and_vectors(embeddings).dropna(), shard_rows
    )
    schema = f"""dimension int, shard long, vectors {dict(rows.dtypes)["embedding"]},
        ids array<long>, id_offsets array<long>, layer_sizes array<long>, neighbours array<int>"""
    return rows.groupBy("dimension", "part").applyInArrow(build_shard, schema)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    beam: int = 128,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Search a stored `index` for each query's `count` nearest neighbours, excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`: the cosine similarity of the
    original vectors in double precision. Ties go to the smaller id. If there are fewer than `count`
    candidates, all are returned.

    Queries have `vec_id` and `embedding`, and are filtered by the same rules as indexed rows. For
    duplicate query ids, the vector that sorts first is used. A query is compared only with vectors
    of the same dimension.

    Args:
        beam: The size of the candidate list during graph search. Larger values improve recall.
    """
    queries_by_id = select_ids_and_vectors(queries).dropna().groupBy("vec_id")
    unique_queries, block_counts = _assign_partitions(
        queries_by_id.agg(F.min("embedding").alias("embedding")), block_queries
    )
    shard_counts = dict(index.groupBy("dimension").agg(F.max("shard") + 1).collect())
    query_groups = unique_queries.withColumn(
        "shard", _explode_partition_ids(shard_counts)
    ).groupBy("dimension", "shard", "part")
    shard_groups = index.withColumn(
        "part", _explode_partition_ids(block_counts)
    ).groupBy("dimension", "shard", "part")
    candidates = shard_groups.cogroup(query_groups).applyInArrow(
        partial(_search_shard, count=count, beam=max(beam, count + 1)),
        "query_id long, vec_id long, score double",
    )
    top_matches = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return top_matches.select("query_id", F.col("pos").alias("rank"), "vec_id", "score")


def _assign_partitions(
    df: DataFrame, partition_size: int
) -> tuple[DataFrame, dict[int, int]]:
    """Add `dimension` and a hash partition id, `part`. Also return partition counts by dimension."""
    df = df.withColumn("dimension", F.array_size("embedding"))
    row_counts = df.groupBy("dimension").count().collect()
    partition_counts = {
        dimension: math.ceil(count / partition_size) for dimension, count in row_counts
    }
    return (
        df.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), _lookup_by_dimension(partition_counts))
        ),
        partition_counts,
    )


def _lookup_by_dimension(mapping: dict[int, int]) -> Column:
    keys, values = (
        F.lit(np.fromiter(items, np.int64)) for items in (mapping, mapping.values())
    )
    return F.try_element_at(
        F.map_from_arrays(keys, values), F.col("dimension").cast("long")
    )


def _explode_partition_ids(partition_counts: dict[int, int]) -> Column:
    return F.explode(F.sequence(F.lit(0), _lookup_by_dimension(partition_counts) - 1))


def _points(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct vectors, shuffled deterministically, with sorted ids and offsets."""
    distinct, point_indices = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.argsort(mix64(np.arange(len(distinct), dtype=np.uint64)))
    point_indices = np.argsort(permutation)[point_indices.ravel()]
    order = np.lexsort((ids, point_indices))
    order = order[find_run_offsets(point_indices[order], ids[order])[:-1]]
    return (
        distinct[permutation],
        ids[order],
        lengths_to_offsets(np.bincount(point_indices[order])),
    )


def _search_shard(
    shards: pa.Table, queries: pa.Table, *, count: int, beam: int
) -> pa.Table:
    """Return one shard's top matches for a block of queries. Either input may be empty."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shards) and len(queries):
        shard = _Shard(shards)
        ids = queries["vec_id"].to_numpy()
        vectors = as_matrix(queries["embedding"])
        for start in range(0, len(ids), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            results.append(shard.nearest(ids[batch], vectors[batch], count, beam))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class _Shard:
    def __init__(self, row: pa.Table):
        def get_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        sizes = get_array("layer_sizes")
        self._layers = np.split(
            get_array("neighbours").reshape(sizes.sum(), -1), np.cumsum(sizes)[:-1]
        )
        self._vectors = to_scaled_float64(get_array("vectors").reshape(sizes[0], -1))
        self._lengths, self._points = l2_norms(self._vectors), to_unit_vectors(
            self._vectors
        )
        self._ids = get_array("ids")
        self._id_offsets = get_array("id_offsets")

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, count: int, beam: int
    ) -> tuple:
        """Return the query ids, vector ids and exact cosines of the graph search's top matches."""
        candidates = hnsw.search(
            self._points, self._layers, to_unit_vectors(queries), beam
        )
        queries = to_scaled_float64(queries)
        dot_products = np.stack(
            [
                (self._vectors[nodes] * query).sum(1)
                for nodes, query in zip(candidates, queries)
            ]
        )
        cosines = dot_products / (
            l2_norms(queries)[:, None] * self._lengths[candidates]
        )

        # Only a node's `count` smallest ids can rank. Take one extra in case one is the query's id.
        id_counts = np.where(
            candidates < 0,
            0,
            np.minimum(np.diff(self._id_offsets)[candidates], count + 1),
        )
        vec_ids = self._ids[
            concat_ranges(self._id_offsets[candidates].ravel(), id_counts.ravel())
        ]
        query_ids = np.repeat(ids, id_counts.sum(axis=1))
        scores = np.repeat(cosines, id_counts.ravel())
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[vec_ids[order] != query_ids[order]]
        order = order[
            concat_ranges(0, np.diff(find_run_offsets(query_ids[order]))) < count
        ]
        return query_ids[order], vec_ids[order], scores[order]

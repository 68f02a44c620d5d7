"""Test exact pair and approximate nearest-neighbour search against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm import cover_tree
from boardwatch.llm.neighbours import build_index, find_nearest_neighbours
from boardwatch.llm.similar_vectors import link_similar_vectors, find_similar_pairs
from boardwatch.llm.vectors import to_unit_vectors
from boardwatch.session import materialize_as_parquet
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    make_embeddings_df,
    reference_connected_components,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def cosine_similarity_matrix(vectors):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors(seed, n_clusters, cluster_size, dimension, noise_std):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(n_clusters, dimension)), cluster_size, axis=0)
    return centres + rng.normal(scale=noise_std, size=centres.shape)


@pytest.mark.parametrize("case", ["one tree", "many trees", "distributed"])
def test_similarity_links_match_brute_force(spark, strained, concurrently, case):
    def check(case):
        vectors = np.vstack(
            [
                make_clustered_vectors(1, 30, 12, 8, 0.25),
                make_clustered_vectors(2, 1, 200, 8, 0.01),
            ]
        ).tolist()
        rows = TextGenerator(4).numbered(vectors + vectors[:1] * 150)
        ids = [vec_id for vec_id, _ in rows]
        adjacency = cosine_similarity_matrix([vector for _, vector in rows]) >= 0.95
        components = reference_connected_components(
            ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
        )
        expected = [
            (i, int(n) - 1, min(components[i]))
            for i, n in zip(ids, adjacency.sum(axis=1))
        ]

        rows += [
            (vec_id, vector)
            for vec_id, vector in enumerate(INVALID_VECTORS * 2, start=1)
        ]
        expected += [
            (vec_id, 0, vec_id) for vec_id in range(1, 2 * len(INVALID_VECTORS) + 1)
        ]
        rows += [
            (None, [1e200, 0.0]),
            (51, [1e-200, 0.0]),
            (51, [1e-200, 0.0]),
            (52, [-1.0, 0.0]),
        ]
        expected += [(None, 2, 51), (51, 2, 51), (51, 2, 51), (52, 0, 52)]
        embeddings_df = make_embeddings_df(
            strained if case == "distributed" else spark, rows
        )
        linked_df = link_similar_vectors(
            embeddings_df, 0.95, 10_000 if case == "one tree" else 40
        )
        assert_same_rows(linked_df, [(*row, row[0] == row[2]) for row in expected])

    concurrently(check)


def test_pairs_just_above_and_below_the_threshold(spark):
    angles = np.cumsum(
        [0, *(math.acos(0.95) + delta for delta in (-1e-12, 1e-12, -1e-12))]
    )
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)])
        for vec_id, angle in enumerate(angles)
    ]
    pairs_df = find_similar_pairs(
        make_embeddings_df(spark, [*rows, (9, rows[0][1])]), 0.95, tree_points=2
    )
    assert_same_rows(pairs_df, [(0, 1, 0.95), (2, 3, 0.95)])


def test_cover_tree_prunes_most_pairs_without_false_negatives():
    points = to_unit_vectors(make_clustered_vectors(3, 300, 10, 16, 0.15))
    radius = math.sqrt(0.1)
    order, depths = cover_tree.build_tree(points, radius)
    tree = cover_tree.CoverTree(points[order], depths, radius)
    visits = np.zeros((3_000, 3_000), int)
    for rows, columns in tree.close_tiles(tree):
        visits[np.ix_(rows, columns)] += 1
    assert (
        visits[np.triu(cosine_similarity_matrix(points[order]) >= 0.95, 1)] == 1
    ).all()
    assert visits.max() == 1 and visits.mean() < 0.1


def test_recall_with_multiple_shards_and_many_duplicates(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(5, 4_000, 1, 48, 0),
            make_clustered_vectors(6, 20, 50, 48, 0.1),
        ]
    )
    vectors = (
        np.vstack([vectors, vectors[[50] * 2_500]]).astype(np.float32).astype(float)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()), pa.float32())
    index_df = materialize_as_parquet(build_index(embeddings_df, shard_rows=2_500))
    assert sorted(sum((shard.ids for shard in index_df.collect()), [])) == list(
        range(len(vectors))
    )

    actual = find_nearest_neighbours(
        index_df, embeddings_df.filter("vec_id % 50 = 0"), 5, block_queries=60
    ).collect()
    similarities = cosine_similarity_matrix(vectors)
    np.fill_diagonal(similarities, -2)
    exact_top_k = np.argsort(-similarities[::50].round(12), axis=1, kind="stable")[
        :, :5
    ]
    assert len(actual) == exact_top_k.size
    assert all(
        row.score == pytest.approx(similarities[row[0], row[2]], abs=1e-14)
        for row in actual
    )
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id // 50] for row in actual])
        >= 0.97
    )
    duplicate_neighbours = [
        row.vec_id for row in sorted(actual) if row.query_id == 5_000
    ]
    assert duplicate_neighbours == [50, 5_001, 5_002, 5_003, 5_004]


def test_search_handles_few_candidates_ties_and_invalid_rows(spark):
    rows = [(0, [1.0, 0.0]), (7, [0.0, 2.0]), (3, [0.0, -1.0]), (5, [-4.0, 0.0])]
    rows += [
        *rows[:2],
        (None, [1.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id NOT IN (3, 5, 7)").union(
        make_embeddings_df(spark, [(99, [1.0])])
    )
    neighbours_df = find_nearest_neighbours(
        materialize_as_parquet(build_index(embeddings_df)), queries_df, 5
    )
    assert_same_rows(neighbours_df, [(0, 1, 3, 0.0), (0, 2, 7, 0.0), (0, 3, 5, -1.0)])


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    assert link_similar_vectors(empty_df, 0.95).collect() == []
    assert (
        find_nearest_neighbours(
            materialize_as_parquet(build_index(empty_df)), empty_df, 5
        ).collect()
        == []
    )

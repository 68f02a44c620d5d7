"""Iterative graph algorithms over a table of edges from `src` to `dst`.

Parallel edges must already be summed into one. Node values are joined to the edges with a
`LookupJoin`, which spreads a high-degree node's edges over several tasks. Lineage is truncated
every few iterations.

Values that are updated for every node in every iteration use a shuffle join regardless of size,
because broadcasting would send them through the driver once per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.joins import LookupJoin, fits_broadcast, is_broadcastable
from boardwatch.session import cached, cut_lineage, step_tables, materialize_as_parquet

_ENDPOINT_COLUMNS = ("node", "other")
_STEPS_PER_TABLE = 5
_LEVELS_PER_PRUNING = 12

# ID of the virtual node through which PageRank redistributes the score of dangling nodes.
_POOL = -1


def symmetrize_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each edge in both directions, as `node`, `other` and `keep_cols`."""
    directions = [("src", "dst"), ("dst", "src")]
    edge_structs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in directions
    ]
    return edges.select(F.inline(F.array(*edge_structs)), *keep_cols)


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Return each `node`'s `in_weight`, `out_weight` and PageRank `score` after `num_iterations`.

    Score propagates along edges in proportion to their `weight`, and a dangling node distributes
    its score over all nodes. To do this, a virtual node receives a copy of every contribution to a
    dangling node and has an edge to every node. Each iteration is then one join and one sum, with
    no global aggregation.
    """
    edges = cut_lineage(edges)
    is_source = F.col("node") == F.col("src")
    is_dangling = F.col("out_weight") == 0
    nodes = _assign_node_numbers(
        symmetrize_edges(edges, "src", "weight")
        .groupBy("node")
        .agg(
            F.sum(F.when(~is_source, F.col("weight")).otherwise(0)).alias("in_weight"),
            F.sum(F.when(is_source, F.col("weight")).otherwise(0)).alias("out_weight"),
        )
    )
    stats_exprs = [F.count("*"), F.count_if(is_dangling), is_broadcastable(nodes)]
    num_nodes, num_dangling, can_broadcast = nodes.agg(*stats_exprs).first()
    uniform_score = 1 / max(num_nodes, 1)

    graph_links = _with_nodes(edges, nodes, can_broadcast).select(
        F.col("src.number").alias("src"),
        F.col("dst.number").alias("dst"),
        (F.col("dst.out_weight") == 0).alias("to_dead_end"),
        (damping * F.col("weight") / F.col("src.out_weight")).alias("share"),
        F.lit(0.0).alias("base"),
    )
    virtual_links = nodes.select(
        F.lit(_POOL),
        "number",
        is_dangling,
        F.lit(damping * uniform_score),
        F.lit((1 - damping) * uniform_score),
    )
    targets = F.when(F.col("to_dead_end"), F.array("dst", F.lit(_POOL))).otherwise(
        F.array("dst")
    )
    links = materialize_as_parquet(
        graph_links.union(virtual_links).withColumn("dst", F.explode(targets))
    )

    virtual_node = edges.sparkSession.range(1).select(
        F.lit(_POOL), F.lit(num_dangling * uniform_score)
    )
    scores = (
        nodes.select("number", F.lit(uniform_score))
        .union(virtual_node)
        .toDF("node", "score")
    )
    new_score = F.sum(F.col("base") + F.col("share") * F.col("score"))
    materialize = step_tables(edges.sparkSession)
    with _edges_by_source(links, broadcast=False) as join_on_src:
        for remaining in reversed(range(num_iterations)):
            scores = (
                join_on_src(scores.hint("merge"))
                .groupBy("dst")
                .agg(new_score)
                .toDF("node", "score")
            )
            if remaining % _STEPS_PER_TABLE == 0:
                scores = materialize(scores)
    return nodes.join(scores.toDF("number", "score"), "number").drop("number")


def bradley_terry(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Return each `node`'s `games`, `points` and Bradley-Terry `strength` after `num_iterations`.

    Each edge holds a pair's number of `games` and the `src_points` scored in them. Uses Hunter's
    minorisation-maximisation update (2004) with a prior of two draws against strength 1 per node,
    which keeps the strength of unbeaten and winless nodes finite and positive.
    """
    edges = cut_lineage(edges)
    dst_points = F.col("games") - F.col("src_points")
    points = F.when(F.col("node") == F.col("src"), F.col("src_points")).otherwise(
        dst_points
    )
    nodes = _assign_node_numbers(
        symmetrize_edges(edges, "src", "games", "src_points")
        .groupBy("node")
        .agg(F.sum("games").alias("games"), F.sum(points).alias("points"))
    )
    can_broadcast = fits_broadcast(nodes)
    indexed_edges = _with_nodes(edges, nodes, can_broadcast).select(
        "src.number", "dst.number", "games"
    )
    links = materialize_as_parquet(indexed_edges.toDF("src", "dst", "games"))

    src_cols = ("src", "a_points", "a")
    dst_cols = ("dst", "b_points", "b")
    denominator_term = (F.col("games") / (F.col("a") + F.col("b"))).alias("pace")
    stacked_endpoints = F.stack(F.lit(2), *src_cols, *dst_cols).alias(
        "node", "points", "own"
    )
    strength = (F.max("points") + 1) / (F.sum("pace") + 2 / (F.max("own") + 1))
    update_exprs = [F.max("points").alias("points"), strength.alias("strength")]

    state = nodes.select("number", "points", F.lit(1.0)).toDF(
        "node", "points", "strength"
    )
    dst_lookup = LookupJoin(links, ["dst"], broadcast=False)
    materialize = step_tables(edges.sparkSession)
    with _edges_by_source(links, broadcast=False) as join_on_src:
        for remaining in reversed(range(num_iterations)):
            state = state.hint("merge")
            triplets = dst_lookup.join(
                join_on_src(state.toDF(*src_cols)), state.toDF(*dst_cols), "inner"
            )
            state = (
                triplets.select(denominator_term, stacked_endpoints)
                .groupBy("node")
                .agg(*update_exprs)
            )
            # Each iteration reads the state twice, doubling the size of the query plan.
            if remaining % 2 == 0:
                state = materialize(state)
    strengths = state.select(F.col("node").alias("number"), "strength")
    return nodes.join(strengths, "number").drop("number")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that appears in `edges` with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the member
    of its neighbourhood with the smallest hash, and the edges are relabelled to match. The graph
    shrinks by a constant factor per iteration, so even long chains take O(log n) iterations.
    """
    mappings: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    edges = cut_lineage(edges.select("src", "dst"))
    for iteration in count(1):
        candidates = [
            F.struct(F.xxhash64(name, F.lit(iteration)), F.col(name).alias("to"))
            for name in _ENDPOINT_COLUMNS
        ]
        mapping = cut_lineage(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min(F.least(*candidates))["to"].alias("component"))
        )
        # The node set only shrinks, so once a mapping fits the broadcast limit, later ones do too.
        can_broadcast = can_broadcast or fits_broadcast(mapping)
        mappings.append((mapping, can_broadcast))
        edges = _truncate_lineage(
            _contract_edges(edges, mapping, can_broadcast), iteration
        )
        if edges.isEmpty():
            break

    components, can_broadcast = mappings.pop()
    for mapping, can_broadcast_mapping in reversed(mappings):
        joined = LookupJoin(mapping, ["component"], can_broadcast).join(
            mapping, components.toDF("component", "final")
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        can_broadcast = can_broadcast_mapping
    return components


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from the `node`s in `start_nodes`.

    Returns each reachable `node` with its `distance` and `via`, its smallest predecessor on a
    shortest path. Edges into visited nodes are pruned every few levels, so the later levels of a
    deep search only scan the remaining edges.
    """
    null_predecessor = F.lit(None).cast(edges.schema["src"].dataType)
    frontier = cut_lineage(
        start_nodes.select(
            "node", F.lit(0).alias("distance"), null_predecessor.alias("via")
        )
    )
    visited = frontier
    edges = edges.select("src", "dst")
    can_broadcast = fits_broadcast(
        edges.select("dst").union(frontier.select("node")).distinct()
    )
    for depth in count(0, _LEVELS_PER_PRUNING):
        recently_visited = frontier
        with _edges_by_source(edges, can_broadcast) as join_on_src:
            for distance in range(depth + 1, depth + _LEVELS_PER_PRUNING + 1):
                neighbours = (
                    join_on_src(frontier.select("node"))
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.lit(distance).alias("distance"), F.min("src").alias("via"))
                )
                frontier = _truncate_lineage(
                    neighbours.join(recently_visited, "node", "left_anti"), distance
                )
                if frontier.isEmpty():
                    return visited.union(
                        recently_visited.filter(F.col("distance") > depth)
                    )
                recently_visited = recently_visited.union(frontier)
        recently_visited = materialize_as_parquet(recently_visited.hint("rebalance"))
        visited = visited.union(recently_visited.filter(F.col("distance") > depth))
        visited_dst = recently_visited.select(F.col("node").alias("dst"))
        edges = materialize_as_parquet(
            LookupJoin(edges, ["dst"], can_broadcast).join(
                edges, visited_dst, "left_anti"
            )
        )


def _assign_node_numbers(nodes: DataFrame) -> DataFrame:
    """Add a surrogate key, `number`, for cheaper repeated joins, and checkpoint to keep it stable."""
    return cut_lineage(nodes.withColumn("number", F.monotonically_increasing_id()))


def _with_nodes(edges: DataFrame, nodes: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace the node names in `src` and `dst` with structs of the nodes' attributes."""
    joined = edges
    for endpoint in ("src", "dst"):
        node_structs = nodes.select("node", F.struct(*nodes.columns[1:])).toDF(
            endpoint, "_packed"
        )
        joined = LookupJoin(edges, [endpoint], can_broadcast).join(
            joined, node_structs, "inner"
        )
        joined = joined.drop(endpoint).withColumnRenamed("_packed", endpoint)
    return joined


@contextmanager
def _edges_by_source(edges: DataFrame, broadcast: bool) -> Iterator:
    """Cache `edges` for repeated joins and yield a function that joins `node` values on `src`."""
    src_lookup = LookupJoin(edges, ["src"], broadcast)
    with cached(src_lookup.arrange(edges)) as cached_edges:
        yield lambda node_values: src_lookup.join(
            cached_edges, node_values.withColumnRenamed("node", "src"), "inner"
        )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("src", "dst"):
        joined = LookupJoin(edges, [endpoint], can_broadcast).join(
            joined, mapping.toDF(endpoint, f"new_{endpoint}"), "inner"
        )
    endpoints = [F.least("new_src", "new_dst"), F.greatest("new_src", "new_dst")]
    return (
        joined.select(endpoints)
        .toDF("src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate lineage with a Parquet write every few iterations, and a faster checkpoint otherwise."""
    return (
        cut_lineage(df) if iteration % _STEPS_PER_TABLE else materialize_as_parquet(df)
    )

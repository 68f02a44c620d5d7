"""Generate candidate pairs within buckets without enumerating all pairs.

An initial, linear-size set of pairs connects nearly all nodes that can be connected. For an exact
result, only pairs whose nodes are still in different components remain to be verified.

Both sides of every join on `bucket` are materialized so that Spark can split skewed buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.tables import materialize_compact


def pair_with_hubs(members_df: DataFrame) -> DataFrame:
    """Given (`bucket`, `node`) rows, pair each bucket's `hub` with every other node in the bucket.

    The hub is the node with the most collisions across all its buckets. Among near-duplicates of a
    text, it is the closest to the original and therefore the most likely to match the others.
    """
    bucket_sizes_df = materialize_compact(
        members_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    colliding_df = materialize_compact(members_df.join(bucket_sizes_df, "bucket"))
    collision_count = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    hubs_df = materialize_compact(
        colliding_df.withColumn("company", collision_count)
        .groupBy("bucket")
        .agg(F.max_by("node", "company").alias("hub"))
    )
    pairs_df = colliding_df.join(hubs_df, "bucket").filter(
        F.col("node") != F.col("hub")
    )
    return materialize_compact(pairs_df.select("bucket", "node", "hub"))


def filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Filter to rows whose `bucket` contains more than one `component`, and materialize them."""
    bucket_flags_df = members_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return materialize_compact(
        members_df.join(
            materialize_compact(bucket_flags_df.filter("mixed")), "bucket", "left_semi"
        )
    )


def find_remaining_pairs(
    members_df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return candidate node pairs (`src`, `dst`) that share a bucket but are not yet connected.

    `members_df` is a materialized table of `bucket`, `node`, `component`, `size` and `reach` (the
    maximum size of a matching node). Nodes with no size-compatible match in their bucket are pruned
    before the self-join. Nodes in a bucket's largest component are never paired with each other.

    Args:
        condition: An additional pair predicate on the `members_df` columns, aliased `a` and `b`.
    """
    component_stats_df = members_df.groupBy("bucket", "component").agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    bucket_stats_df = component_stats_df.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max_by("component", "count").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidates_df = materialize_compact(
        members_df.join(
            materialize_compact(bucket_stats_df.filter(F.col("parts") > 1)), "bucket"
        )
        .filter(
            (F.col("reach") >= F.col("least_size"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select(
            *members_df.columns,
            (F.col("component") == F.col("largest")).alias("in_largest"),
        )
    )
    pairs_df = (
        candidates_df.filter(~F.col("in_largest"))
        .alias("a")
        .join(candidates_df.alias("b"), "bucket")
        .filter(F.col("b.in_largest") | (F.col("a.component") < F.col("b.component")))
        .filter(
            (F.col("a.size") <= F.col("b.reach"))
            & (F.col("b.size") <= F.col("a.reach"))
        )
        .filter(F.lit(True) if condition is None else condition)
    )
    edge_cols = [
        F.greatest("a.node", "b.node").alias("src"),
        F.least("a.node", "b.node").alias("dst"),
    ]
    return materialize_compact(pairs_df.select(edge_cols).distinct())

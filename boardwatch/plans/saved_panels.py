"""Panels that users have saved in `panel_defs`.

Value counts are computed once per field in use, regardless of the number of panels, and then
shared across panels.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from boardwatch.operators.histogram import build_histograms
from boardwatch.operators.joins import LookupJoin, is_broadcastable
from boardwatch.operators.literals import empty_table
from boardwatch.operators.terms import top_terms, with_other_bucket
from boardwatch.options import RunOptions
from boardwatch.schemas import INT, RATINGS, STRING, make_schema
from boardwatch.session import cut_lineage
from boardwatch.sinks.tables import publish
from boardwatch.sources.indices import union_indices, find_indices, match_index_names
from boardwatch.sources.tables import read_table

# Supported fields for each panel kind.
PANEL_FIELDS = {
    "terms": ("id", "speed", "status", "white", "black", "opening_name", "winner"),
    "histogram": RATINGS,
}
DEFAULT_TERMS = 7

Indices = Mapping[str, DataFrame]


def saved_terms_panels(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Refresh all saved top-terms panels, applying their index patterns and Other/Missing options.

    Definitions with no matching index or an unknown field are written to `skipped_terms_panels`.
    """
    size = F.when(F.col("max_terms") >= 1, F.col("max_terms")).otherwise(DEFAULT_TERMS)
    indices = find_indices(spark, data_dir)
    settings = [size.alias("size"), "other_bucket", "missing_bucket"]
    panels = _load_valid_panels(spark, data_dir, indices, "terms", options, *settings)
    max_size, can_broadcast, *fields_per_index = panels.agg(
        F.max("size"), *_panel_requirement_aggs(panels, indices)
    ).first()
    value_counts = cut_lineage(_value_counts(spark, indices, fields_per_index, STRING))
    counts = _count_panel_values(
        panels, indices, value_counts, can_broadcast
    ).withColumnRenamed("value", "term")
    buckets = counts.filter(F.col("term").isNotNull() | F.col("missing_bucket"))
    ranked = top_terms(buckets, ["panel_id"], max_size or DEFAULT_TERMS)
    top_buckets = ranked.filter(F.col("pos") <= F.col("size"))
    bucket_kind = F.when(F.col("is_other"), "other").when(
        F.col("term").isNull(), "missing"
    )
    return with_other_bucket(
        top_buckets, buckets.filter("other_bucket"), ["panel_id"]
    ).select(
        "panel_id",
        "pos",
        bucket_kind.otherwise("term").alias("bucket_kind"),
        F.when(~F.col("is_other"), F.col("term")).alias("term"),
        "cnt",
    )


def saved_histogram_panels(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Refresh all saved rating histograms, with fixed or automatic bin width and empty bins kept.

    Definitions with no matching index or an unknown field are written to
    `skipped_histogram_panels`.
    """
    indices = find_indices(spark, data_dir)
    panels = _load_valid_panels(
        spark, data_dir, indices, "histogram", options, "bin_width"
    )
    can_broadcast, *fields_per_index = panels.agg(
        *_panel_requirement_aggs(panels, indices)
    ).first()
    rating_counts = _value_counts(spark, indices, fields_per_index, INT).filter(
        F.col("value").isNotNull()
    )
    counts = cut_lineage(
        _count_panel_values(panels, indices, rating_counts, can_broadcast)
    )
    return build_histograms(
        counts, ["panel_id"], few=can_broadcast, fixed_width="bin_width"
    ).drop("pos")


def saved_panel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved panel's document count, or the reason it is empty.

    `with_value` counts the documents in which the panel's field is not null. `problem` is
    'unknown_kind', 'unknown_field', 'no_index' or 'no_values', and null for a healthy panel.
    """
    fields = [field for kind_fields in PANEL_FIELDS.values() for field in kind_fields]
    indices = find_indices(spark, data_dir)
    # One row per index and field, so safe to broadcast.
    non_null_counts = (
        union_indices(spark, indices)
        .groupBy("index_name")
        .agg(
            F.count("*").alias("documents"),
            *[F.count(field).alias(field) for field in fields],
        )
        .unpivot(["index_name", "documents"], fields, "field_name", "with_value")
    )
    source_indices = F.when(F.col("problem").isNull(), F.col("indices"))
    problem = F.coalesce("problem", F.when(F.col("with_value") == 0, "no_values"))
    return (
        _validate_panels(spark, data_dir, indices)
        .withColumn("index_name", F.explode_outer(source_indices))
        .join(F.broadcast(non_null_counts), ["index_name", "field_name"], "left")
        .groupBy("panel_id", "title", "problem")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("documents", "with_value")
            ]
        )
        .select(
            "panel_id", "title", "documents", "with_value", problem.alias("problem")
        )
    )


def _validate_panels(spark: SparkSession, data_dir: str, indices: Indices) -> DataFrame:
    """Return panel definitions with their matched `indices` and any validation `problem`."""
    field_is_known = F.coalesce(
        *[
            F.when(F.col("kind") == kind, F.col("field_name").isin(*fields))
            for kind, fields in PANEL_FIELDS.items()
        ],
        F.lit(False),
    )
    problem = (
        F.when(~F.col("kind").isin(*PANEL_FIELDS), "unknown_kind")
        .when(~field_is_known, "unknown_field")
        .when(F.size("indices") == 0, "no_index")
    )
    definitions = read_table(spark, data_dir, "panel_defs")
    matched = definitions.withColumn(
        "indices", match_index_names(F.col("index_pattern"), indices)
    )
    return matched.withColumn("problem", problem)


def _load_valid_panels(
    spark: SparkSession,
    data_dir: str,
    indices: Indices,
    kind: str,
    options: RunOptions,
    *settings: Column | str,
) -> DataFrame:
    """Return valid `kind` panels with a `uses_<n>` flag per index; publish the rest as skipped."""
    panels = _validate_panels(spark, data_dir, indices).filter(F.col("kind") == kind)
    skipped = panels.filter(F.col("problem").isNotNull()).drop("indices")
    publish(skipped, f"{options.folder(spark)}/skipped_{kind}_panels")
    index_flags = [
        F.array_contains("indices", name).alias(f"uses_{n}")
        for n, name in enumerate(indices)
    ]
    valid_panels = panels.filter(F.col("problem").isNull())
    return valid_panels.select("panel_id", "field_name", *index_flags, *settings)


def _panel_requirement_aggs(panels: DataFrame, indices: Indices) -> list[Column]:
    """Return aggregates for whether the panels can be broadcast and the fields used per index."""
    used_fields = [
        F.when(F.col(f"uses_{n}"), F.col("field_name")) for n in range(len(indices))
    ]
    return [is_broadcastable(panels), *map(F.collect_set, used_fields)]


def _value_counts(
    spark: SparkSession,
    indices: Indices,
    fields_per_index: list[list[str]],
    value_type: DataType,
) -> DataFrame:
    """Count documents per `field_name` and `value`; `in_index` holds one count per index."""
    unpivoted = [
        union_indices(spark, {name: index}).unpivot(
            "index_name", fields, "field_name", "value"
        )
        for (name, index), fields in zip(indices.items(), fields_per_index)
        if fields
    ]
    empty_df = empty_table(
        spark, make_schema(index_name=STRING, field_name=STRING, value=value_type)
    )
    by_value = reduce(DataFrame.union, unpivoted, empty_df).groupBy(
        "field_name", "value"
    )
    counts = [F.count_if(F.col("index_name") == name) for name in indices]
    return by_value.agg(F.array(counts).cast("array<long>").alias("in_index"))


def _count_panel_values(
    panels: DataFrame, indices: Indices, value_counts: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Join each panel to its field's values in its matched indices, summing counts into `cnt`."""
    joined = LookupJoin(value_counts, ["field_name"], can_broadcast).join(
        value_counts, panels, "inner"
    )
    counts = [
        F.col("in_index")[n] * F.col(f"uses_{n}").cast("int")
        for n in range(len(indices))
    ]
    return joined.withColumn("cnt", sum(counts, F.lit(0).cast("long"))).filter(
        F.col("cnt") > 0
    )

"""Dictionary encoding of string columns, with indices assigned alphabetically.

Indices match Spark's `StringIndexer` with alphabetical ordering and `handleInvalid="keep"`. The
dictionaries remain DataFrames, so they scale to dirty, high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.joins import LookupJoin, is_broadcastable
from boardwatch.operators.literals import literal_table
from boardwatch.operators.timeline import RunningCount, Timeline
from boardwatch.schemas import INT, LONG, STRING, select_fields, make_schema
from boardwatch.session import cut_lineage

ENTRY_SCHEMA = make_schema(column_name=STRING, idx=INT, term=STRING, row_count=LONG)


@dataclass(frozen=True, eq=False)
class Dictionaries:
    """Zero-based term indices per column, with a final null entry for null and unseen values."""

    entries: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> Dictionaries:
        """Build the dictionaries in one pass. `weight` names an optional row weight column."""
        row_weight = F.col(weight) if weight else F.lit(1)
        strings_df = df.select(
            row_weight.alias("row_count"), *[F.col(c).cast("string") for c in columns]
        )
        fallback_entries = literal_table(
            df.sparkSession,
            [(column, None, 0) for column in columns],
            select_fields(ENTRY_SCHEMA, "column_name", "term", "row_count"),
        )
        terms = (
            strings_df.unpivot("row_count", list(columns), "column_name", "term")
            .unionByName(fallback_entries)
            .groupBy("column_name", "term")
            .agg(F.sum("row_count").alias("row_count"))
            .withColumn("is_spare", F.col("term").isNull())
        )
        ranked = Timeline.of(terms, ["column_name"], ["is_spare", "term"]).scan(
            no=RunningCount()
        )
        entries = ranked.rows.withColumn("idx", (F.col("no") - 1).cast("int"))
        return cls(cut_lineage(entries.select(*ENTRY_SCHEMA.names)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dictionaries:
        return cls(spark.read.schema(ENTRY_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.entries.write.parquet(path)

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_index` and `<column>_unseen`. Values are cast to string for the lookup."""
        encoded_df = df
        for column in columns:
            fallback_index, can_broadcast = self._extents[column]
            column_entries = self.entries.filter(F.col("column_name") == column)
            lookup_df = column_entries.select(
                F.col("term").alias("_term"), F.col("idx").alias("_idx")
            )
            join_key = F.col(column).cast("string")
            term_join = LookupJoin(
                df.select(join_key.alias("_term")), ["_term"], can_broadcast
            )
            joined_df = term_join.join(
                encoded_df.withColumn("_term", join_key), lookup_df
            )
            encoded_df = joined_df.select(
                *encoded_df.columns,
                F.coalesce("_idx", F.lit(fallback_index)).alias(f"{column}_index"),
                F.col("_idx").isNull().alias(f"{column}_unseen"),
            )
        return encoded_df

    @cached_property
    def _extents(self) -> dict[str, tuple[int, bool]]:
        """Each column's maximum index and whether its entries are small enough to broadcast."""
        by_column = self.entries.groupBy("column_name")
        stats = by_column.agg(F.max("idx"), is_broadcastable(self.entries)).collect()
        return {
            column: (max_index, can_broadcast)
            for column, max_index, can_broadcast in stats
        }

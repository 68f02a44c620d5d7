"""Incrementally maintained dashboard aggregates that avoid rescanning an index."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.functions.times import to_day
from boardwatch.operators.histogram import build_histograms
from boardwatch.operators.panels import (
    TERM_PANELS,
    build_panels_from_counts,
    build_term_panels,
    value_counts,
)
from boardwatch.operators.reshape import unpivot_ratings, unpivot_fields
from boardwatch.operators.wire import decode, is_result
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    DOUBLE,
    ENDED_TOPIC,
    INDICES,
    INT,
    LONG,
    RATINGS,
    STRING,
    make_schema,
)
from boardwatch.session import cut_lineage
from boardwatch.sinks.tables import DayPartitionedTable, PublishedTable, VersionedStore
from boardwatch.streaming.job import MergeJob

_DAILY_KEY_SCHEMA = make_schema(
    day=DATE, speed=STRING, opening_name=STRING, winner=STRING
)


def stream_dashboard(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Incrementally update all four panels from the two indices, reading each document once."""
    return Dashboard(spark, options).run(data_dir)


def stream_top_terms(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Update the openings and winners panels directly from the results stream."""
    return TermPanels(spark, options).run(data_dir)


def stream_rating_histograms(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Keep both rating histograms up to date from the topics, widening the bins as needed."""
    return RatingPanels(spark, options).run(data_dir)


def daily_panel_counts_merge(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Maintain daily counts of result documents so panels do not have to rescan the index."""
    return DailyCounts(spark, options).run(data_dir)


class PanelJob(MergeJob):
    """Keeps value counts in Spark's state store and overwrites `panels` after every batch.

    `result` reads a versioned copy, so it remains readable while the job is running.
    """

    output_mode = "complete"
    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.panels = PublishedTable(spark, self.path("panels"))
        self._versions = VersionedStore(spark, self.path("panel_versions"))

    @abstractmethod
    def draw(self, counts: DataFrame) -> DataFrame:
        """Build the panels from the cumulative counts."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        published = self.panels.write(self.draw(cut_lineage(batch)))
        self._versions.add(published.write.parquet, batch_id)

    def is_applied(self, batch_id: int) -> bool:
        return self._versions.has(batch_id)

    def result(self) -> DataFrame:
        return self._versions.read(self.schema)


class Dashboard(PanelJob):
    """Builds all four panels. State holds one count per opening, winner and rating."""

    reads = INDICES
    paces_all = True
    schema = make_schema(panel=STRING, pos=INT, bucket=STRING, cnt=LONG, pct=DOUBLE)

    def prepare(self, ended_docs: DataFrame, live_docs: DataFrame) -> DataFrame:
        return value_counts(ended_docs.unionByName(live_docs, allowMissingColumns=True))

    def draw(self, counts: DataFrame) -> DataFrame:
        return build_panels_from_counts(counts)


class TermPanels(PanelJob):
    """Builds the term panels. State holds one count per opening and per winner."""

    topics = (ENDED_TOPIC,)
    schema = make_schema(panel=STRING, pos=INT, term=STRING, cnt=LONG, pct=DOUBLE)

    def prepare(self, messages: DataFrame) -> DataFrame:
        results = decode(messages.filter(is_result()), *TERM_PANELS.values())
        terms = unpivot_fields(results, TERM_PANELS, "panel", "term")
        return terms.groupBy("panel", "term").agg(F.count("*").alias("cnt"))

    def draw(self, counts: DataFrame) -> DataFrame:
        return build_term_panels(counts)


class RatingPanels(PanelJob):
    """Builds the rating histograms. State is per rating, not per bin, so bin width can change."""

    schema = make_schema(side=STRING, bin_start=LONG, width=LONG, cnt=LONG)

    def prepare(self, messages: DataFrame) -> DataFrame:
        ratings = unpivot_ratings(decode(messages, *RATINGS))
        by_value = ratings.groupBy("side", F.col("rating").alias("value"))
        return by_value.agg(F.count("*").alias("cnt"))

    def draw(self, counts: DataFrame) -> DataFrame:
        return build_histograms(counts, ["side"], few=True).drop("pos")


class DailyCounts(MergeJob):
    """Merges each batch into `daily_counts`. Late documents count toward their creation date."""

    reads = ("ended_docs",)

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        schema = make_schema(_DAILY_KEY_SCHEMA, documents=LONG, last_doc_id=LONG)
        self.counts = DayPartitionedTable(spark, self.path("daily_counts"), schema)

    def prepare(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            to_day("created_at").alias("day"),
            *_DAILY_KEY_SCHEMA.names[1:],
            F.lit(1).alias("documents"),
            F.col("doc_id").alias("last_doc_id"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_id, batch, self._add_up)

    def is_applied(self, batch_id: int) -> bool:
        return self.counts.has(batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_DAILY_KEY_SCHEMA.names).agg(
            F.sum("documents").alias("documents"),
            F.max("last_doc_id").alias("last_doc_id"),
        )

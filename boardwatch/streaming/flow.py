"""The end-to-end streaming pipeline: collect, route, ingest and score, update the dashboard.

Each stage is a separate query that reads the committed output of the previous stage, so the
pipeline can be stopped at any point and restarted with the same options. Its target stores both
indices in the layout the reports expect, so it can be used as their data directory.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.folders import AtomicFolder
from boardwatch.options import RunOptions
from boardwatch.schemas import TIMESTAMP_NTZ
from boardwatch.session import run_concurrently
from boardwatch.sinks.streams import FileSink, create_index_sink
from boardwatch.sources.tables import table_path
from boardwatch.streaming.collect import EndedCollector, LiveCollector
from boardwatch.streaming.ingest import EndedIngest, IndexJob
from boardwatch.streaming.job import QueryGroup
from boardwatch.streaming.panels import Dashboard
from boardwatch.streaming.route import BacklogRouter, Router
from boardwatch.streaming.score import LiveScorer


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Run the full pipeline, from feed responses and exports to the stored `dashboard/panels`.

    With a trigger interval, all stages keep running concurrently.
    """
    with StreamingPipeline(spark, data_dir, options) as pipeline:
        train = partial(pipeline.scorer.provide_model, data_dir, training_csv, model)
        run_concurrently(spark, pipeline.collect_and_route, train)
        pipeline.consume()
        dashboard = Dashboard(spark, pipeline.options.for_stage("dashboard"))
        pipeline.start(
            dashboard,
            pipeline.new_documents(pipeline.ingest),
            pipeline.new_documents(pipeline.scorer),
        )
        pipeline.finish()
        return dashboard.result()


def broker_to_search_index(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    training_csv: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Route intake events to a broker, then ingest and score its topics into two indices.

    The `connections` option configures the broker and the search cluster; either falls back to
    directories under the target if omitted. If a `topic_messages` table exists, it is published to
    the broker first as a backlog. Returns the documents of both indices.
    """
    has_backlog = AtomicFolder(spark, table_path(data_dir, "topic_messages")).has(".")
    router_cls = BacklogRouter if has_backlog else Router
    with StreamingPipeline(spark, data_dir, options) as pipeline:
        pipeline.start(router_cls(spark, pipeline.options.for_stage("route")))
        pipeline.scorer.provide_model(data_dir, training_csv, model)
        pipeline.finish_stage()
        pipeline.consume()
        pipeline.finish()
        return pipeline.documents()


class StreamingPipeline(QueryGroup):
    """Orchestrates the collectors, the router and the two topic consumers."""

    def __init__(self, spark: SparkSession, data_dir: str, options: RunOptions):
        options = options.resolved(spark)
        topics = options.topics or f"{options.target}/topics"
        super().__init__(spark, data_dir, replace(options, topics=topics))
        stage_options = self.options.for_stage
        self.ingest = EndedIngest(
            spark,
            stage_options("ingest"),
            create_index_sink(EndedIngest.table, options),
        )
        self.scorer = LiveScorer(
            spark, stage_options("score"), create_index_sink(LiveScorer.table, options)
        )

    def collect_and_route(self) -> None:
        """Run both collectors and route their output."""
        live_collector = LiveCollector(
            self._spark, self.options.for_stage("collect_live")
        )
        ended_collector = EndedCollector(
            self._spark, self.options.for_stage("collect_ended")
        )
        self.start(live_collector)
        self.start(ended_collector)
        self.finish_stage()
        snapshots = _to_intake_events(
            live_collector.json_lines(), "poll_id", "polled_at"
        )
        results = _to_intake_events(
            ended_collector.json_lines(), "export_id", "exported_at"
        )
        self.start(
            Router(self._spark, self.options.for_stage("route")),
            snapshots.union(results),
        )
        self.finish_stage()

    def consume(self) -> None:
        """Run ingestion and scoring concurrently, each on its own topic."""
        self.start(self.ingest)
        self.start(self.scorer)
        self.finish_stage()

    def new_documents(self, job: IndexJob) -> DataFrame:
        """Stream a consumer's index. A search index cannot be streamed, so its topic is used."""
        if isinstance(job.sink, FileSink):
            return job.sink.load(self._spark.readStream, job.schema)
        return job.transform(*self.sources(job))

    def documents(self) -> DataFrame:
        """Return the current documents of both indices, tagged with `index_name`."""
        ended_docs, live_docs = (
            job.result().select(F.lit(job.table).alias("index_name"), "*")
            for job in (self.ingest, self.scorer)
        )
        return ended_docs.unionByName(live_docs, allowMissingColumns=True)


def _to_intake_events(lines: DataFrame, id_field: str, time_field: str) -> DataFrame:
    """Convert a collector's JSON lines to intake events with the poll or export id and time."""
    metadata = F.json_tuple("value", id_field, time_field).alias("intake_id", "sent_at")
    return lines.select(metadata, "value").select(
        F.col("intake_id").cast("long"),
        F.col("sent_at").cast(TIMESTAMP_NTZ),
        F.col("value").alias("payload"),
    )

"""Base classes for streaming jobs, covering targets, checkpoints, triggers and result access."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import replace
from itertools import cycle
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from boardwatch.folders import AtomicFolder
from boardwatch.options import RunOptions
from boardwatch.schemas import TABLE_SCHEMAS, TOPICS
from boardwatch.sinks.streams import FileSink, StreamSink
from boardwatch.sinks.tables import AppendTable
from boardwatch.sources.landing import LANDING_TABLES, stream_landing
from boardwatch.sources.streams import open_stream, create_rate_limited_reader

_PAIRING_FILE = "_pairing"

# How long to wait on one running query before polling the next.
_POLL_INTERVAL_SECONDS = 1


class StreamJob(ABC):
    """A streaming query and its output tables. Resumes when recreated with the same options."""

    # Input tables, in the order their streams are passed to the job.
    reads: ClassVar[tuple[str, ...]] = ("topic_messages",)
    # Topics to subscribe to when reading from a broker.
    topics: ClassVar[tuple[str, ...]] = TOPICS
    # Whether the `files_per_batch` rate limit applies to all input tables, not just the first.
    paces_all: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        self.spark = spark
        self.options = options.resolved(spark)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint and trigger unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def path(self, name: str) -> str:
        return f"{self.options.target}/{name}"

    def source(self, data_dir: str, table: str) -> DataFrame:
        """Open an input table as a stream. The `source` option applies only to the first table."""
        if table == self.reads[0]:
            return open_stream(self.spark, data_dir, table, self.options, self.topics)
        files_per_batch = self.options.files_per_batch if self.paces_all else None
        options = replace(self.options, source=None, files_per_batch=files_per_batch)
        return open_stream(self.spark, data_dir, table, options)

    def start(self, *streams: DataFrame) -> StreamingQuery:
        self._pair_target_with_checkpoint()
        interval = self.options.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", self.options.checkpoint
        )
        return writer.trigger(**trigger).start()

    def run(self, data_dir: str) -> DataFrame:
        """Stream the input tables from `data_dir` until the query ends, and return the result."""
        with QueryGroup(self.spark, data_dir, self.options) as queries:
            queries.start(self)
            queries.finish()
        return self.result()

    def _pair_target_with_checkpoint(self) -> None:
        """Pair the target and checkpoint on first use, and raise if they do not match.

        A new checkpoint restarts batch ids at 0, so an existing target would treat its batches as
        replays and silently skip them. A new target would be missing all previously processed data.
        """
        target = AtomicFolder(self.spark, self.options.target)
        checkpoint = AtomicFolder(self.spark, self.options.checkpoint)
        if not checkpoint.has(_PAIRING_FILE):
            checkpoint.write_text(_PAIRING_FILE, uuid.uuid4().hex)
        token = checkpoint.read_text(_PAIRING_FILE)
        if not target.has(_PAIRING_FILE) and not checkpoint.has("offsets"):
            target.write_text(_PAIRING_FILE, token)
        if not target.has(_PAIRING_FILE) or target.read_text(_PAIRING_FILE) != token:
            raise ValueError(
                f"{target.path} and the checkpoint {checkpoint.path} do not match."
            )


class AppendJob(StreamJob):
    """A job that applies a row-level transformation and appends the output to a sink."""

    # Output table name (under the target, unless another sink is given) and schema.
    table: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(
        self,
        spark: SparkSession,
        options: RunOptions = RunOptions(),
        sink: StreamSink | None = None,
    ):
        super().__init__(spark, options)
        self.sink = sink or self.default_sink()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append. Accepts both batch and streaming DataFrames."""

    def default_sink(self) -> StreamSink:
        return FileSink(self.path(self.table))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.sink.writer(self.transform(stream).select(*self.schema.names))

    def result(self) -> DataFrame:
        return self.sink.read(self.spark, self.schema)


class MergeJob(StreamJob):
    """An idempotent job that applies micro-batches to tables, skipping those already applied."""

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Retried with the same batch if interrupted."""

    @abstractmethod
    def is_applied(self, batch_id: int) -> bool:
        """Return whether the final write in `apply` has been committed for this batch."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        stream_writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return stream_writer.foreachBatch(self._apply_once)

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if not self.is_applied(batch_id):
            self.apply(batch, batch_id)
        elif self.output_mode != "append":
            # Spark commits the state of an aggregation only when its output has been consumed.
            batch.write.format("noop").mode("append").save()


class LandingLoader(MergeJob):
    """Loads a landing table's raw files into `rows`, assigning ids in arrival order.

    A line's position in its file is available in a micro-batch but not in a streaming DataFrame.
    """

    def __init__(self, spark: SparkSession, options: RunOptions, table: str):
        super().__init__(spark, options)
        self.rows = AppendTable(spark, self.path("rows"), TABLE_SCHEMAS[table])
        self._table = table

    def files(self) -> DataFrame:
        reader = create_rate_limited_reader(self.spark, self.options)
        return stream_landing(reader, self.options.landing, self._table)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with_position = batch.withColumn("place", F.monotonically_increasing_id())
        self.rows.append_numbered(
            batch_id,
            with_position,
            TABLE_SCHEMAS[self._table].names[0],
            "origin",
            "place",
        )

    def is_applied(self, batch_id: int) -> bool:
        return self.rows.has(batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()


class QueryGroup:
    """Context manager that runs the queries of one or more jobs and stops them on exit."""

    def __init__(self, spark: SparkSession, data_dir: str, options: RunOptions):
        self.options = options
        self._spark = spark
        self._data_dir = data_dir
        self._queries: list[StreamingQuery] = []
        self._loaders: dict[str, LandingLoader] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for query in self._queries:
            query.stop()

    def sources(self, job: StreamJob) -> list[DataFrame]:
        """Open the job's input tables as streams, with a separate loader for each landing table."""
        landing_tables = LANDING_TABLES if self.options.landing else ()
        return [
            (
                self._loaded(table)
                if table in landing_tables
                else job.source(self._data_dir, table)
            )
            for table in job.reads
        ]

    def start(self, job: StreamJob, *streams: DataFrame) -> None:
        """Start a job on the given streams, defaulting to its own sources."""
        self._queries.append(job.start(*streams or self.sources(job)))

    def finish_stage(self) -> None:
        """In an `availableNow` run, wait for the started queries to process all their input."""
        if self.options.every is None:
            for query in self._queries:
                query.awaitTermination()

    def finish(self) -> None:
        """Wait until an `availableNow` run completes, or else any query stops. Raise on failure."""
        self.finish_stage()
        for query in cycle(self._queries):
            if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                break

    def _loaded(self, table: str) -> DataFrame:
        if table not in self._loaders:
            loader = LandingLoader(
                self._spark, self.options.for_stage(f"load_{table}"), table
            )
            self.start(loader, loader.files())
            self.finish_stage()
            self._loaders[table] = loader
        return self._loaders[table].rows.stream(
            create_rate_limited_reader(self._spark, self.options)
        )

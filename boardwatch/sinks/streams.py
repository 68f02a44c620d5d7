"""Sinks that streaming queries append to directly."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from boardwatch.operators.wire import JSON_OPTIONS
from boardwatch.options import Connections, RunOptions
from boardwatch.schemas import select_fields
from boardwatch.sources.tables import table_path

_DOCUMENT_KEY = "doc_key"


class StreamSink(Protocol):
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for `df`; the caller sets the checkpoint location and trigger."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rows written to the sink so far."""


@dataclass(frozen=True)
class FileSink:
    """Spark's file sink, whose metadata log of committed files gives exactly-once output.

    To read one partition, load the sink's root and filter. Loading the partition directory
    directly would bypass the metadata log.
    """

    path: str
    form: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format(self.form).options(
            path=self.path, **JSON_OPTIONS
        )
        return writer.partitionBy(*self.partition_by)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.load(spark.read, schema)

    def load(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType
    ) -> DataFrame:
        """Load the committed rows; a stream reader also picks up future commits."""
        # Spark returns partition columns last, regardless of their position in the declared schema.
        read_schema = select_fields(
            schema, *sorted(schema.names, key=lambda name: name in self.partition_by)
        )
        return reader.load(self.path, self.form, read_schema, **JSON_OPTIONS).select(
            *schema.names
        )


@dataclass(frozen=True)
class ElasticsearchSink:
    """Sink for an Elasticsearch index. Requires the `es` connector on the classpath.

    Documents are keyed by `doc_id` and game id, so replaying a batch is idempotent.

    Attributes:
        connection: Connector options, such as `es.nodes` and `es.port`.
    """

    name: str
    connection: Mapping[str, str]

    @property
    def options(self) -> dict[str, str]:
        defaults = {
            "es.mapping.id": _DOCUMENT_KEY,
            "es.mapping.exclude": _DOCUMENT_KEY,
            # By default the connector reads empty strings back as null.
            "es.field.read.empty.as.null": "false",
        }
        return {**defaults, **self.connection, "es.resource": self.name}

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return to_search_documents(df).writeStream.format("es").options(**self.options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.format("es").schema(schema).options(**self.options).load()


def to_search_documents(df: DataFrame) -> DataFrame:
    """Add the document key and format `created_at` as an ISO 8601 string.

    The connector does not support timestamps without a time zone.
    """
    iso_time = F.translate(F.col("created_at").cast("string"), " ", "T")
    key = F.concat_ws(":", "doc_id", F.xxhash64("id"))
    return df.withColumns({"created_at": iso_time, _DOCUMENT_KEY: key})


def create_index_sink(name: str, options: RunOptions) -> StreamSink:
    """Create an Elasticsearch sink if configured, otherwise a file sink under `options.target`."""
    connections = Connections.of(options)
    if connections.search:
        return ElasticsearchSink(
            connections.indices.get(name, name), connections.search
        )
    return FileSink(table_path(options.target, name))

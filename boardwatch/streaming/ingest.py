"""Consumers that append a topic's messages to a table."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boardwatch.operators.wire import decode, is_result
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    ENDED_GAME_SCHEMA,
    ENDED_TOPIC,
    LONG,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    make_schema,
)
from boardwatch.sinks.streams import StreamSink, create_index_sink
from boardwatch.streaming.job import AppendJob

DEFAULT_REPLAY_START = "2024-04-18 00:00:00"


def ended_stream_ingest(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Ingest the ended games topic into an append-only table using a fixed schema."""
    return EndedIngest(spark, options).run(data_dir)


def topic_replay_since(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Backfill after an outage by consuming the topics from 'earliest', 'latest' or a timestamp.

    After the first run, the checkpoint takes precedence over the `start` option.
    """
    start = options.start or DEFAULT_REPLAY_START
    return Backfill(spark, replace(options, start=start)).run(data_dir)


class IndexJob(AppendJob):
    """Appends one document per message to the index `table`, in the layout the reports expect.

    `message_id` is renamed to `doc_id` and `sent_at` to `created_at`. Without a search cluster, the
    index is written to `<table>.parquet` under the target, where other jobs can read it as input.
    """

    @abstractmethod
    def games(self, messages: DataFrame) -> DataFrame:
        """Return the messages to index, with the payload decoded into game fields."""

    def default_sink(self) -> StreamSink:
        return create_index_sink(self.table, self.options)

    def transform(self, messages: DataFrame) -> DataFrame:
        column_mapping = {"message_id": "doc_id", "sent_at": "created_at"}
        return self.games(messages).withColumnsRenamed(column_mapping)

    def result(self) -> DataFrame:
        """Return the indexed game fields for each `message_id`."""
        read_schema = select_fields(
            self.schema, *[name for name in self.schema.names if name != "created_at"]
        )
        return self.sink.read(self.spark, read_schema).withColumnRenamed(
            "doc_id", "message_id"
        )


class EndedIngest(IndexJob):
    """Indexes every result, including duplicates. Malformed ones have null in all game fields."""

    topics = (ENDED_TOPIC,)
    table = "ended_docs"
    schema = TABLE_SCHEMAS[table]

    def games(self, messages: DataFrame) -> DataFrame:
        return decode(messages.filter(is_result()), *ENDED_GAME_SCHEMA.names)


class Backfill(AppendJob):
    """Replays the messages of all topics from a starting position."""

    table = "backfill"
    schema = make_schema(
        message_id=LONG,
        topic=STRING,
        sent_at=TIMESTAMP_NTZ,
        id=STRING,
        speed=STRING,
        status=STRING,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "id", "speed", "status")

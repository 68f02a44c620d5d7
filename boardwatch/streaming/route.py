"""Event routing to topics and strict validation of the routed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwatch.operators.wire import validate_messages, with_topic
from boardwatch.options import RunOptions
from boardwatch.schemas import INT, LONG, TABLE_SCHEMAS, STRING, TOPICS, make_schema
from boardwatch.sinks.streams import FileSink, StreamSink
from boardwatch.sources.brokers import ROUTED_EVENT_SCHEMA, FolderBroker, create_broker
from boardwatch.sources.streams import open_stream
from boardwatch.streaming.job import AppendJob

# Sort key for messages within a batch. The hash is only a tiebreaker for deterministic replays.
_ARRIVAL_SCHEMA = make_schema(source=INT, id=LONG, hash=LONG)


def route_intake_to_topics(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Route each incoming record to the ended-games or live-games topic based on its type."""
    return Router(spark, options).run(data_dir)


def topic_dead_letters(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Strictly validate both topics and dead-letter each invalid message with a failure reason."""
    return DeadLetterRouter(spark, options).run(data_dir)


class Router(AppendJob):
    """Forwards events unchanged. Any not tagged as ended go to the live topic, even if malformed."""

    reads = ("intake_events",)
    table = "topics"
    schema = ROUTED_EVENT_SCHEMA

    def default_sink(self) -> StreamSink:
        return create_broker(self.options) or FolderBroker(self.path(self.table))

    def transform(self, events: DataFrame) -> DataFrame:
        arrival = F.struct(
            F.lit(1), "intake_id", F.xxhash64("sent_at", "payload")
        ).cast(_ARRIVAL_SCHEMA)
        return with_topic(events).withColumn("arrival", arrival)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return self.sink.writer(self.transform(events))


class BacklogRouter(Router):
    """A router that also backfills the broker from the `topic_messages` table.

    Backlog messages keep their topics and are ordered before the events in the same batch.
    """

    reads = ("intake_events", "topic_messages")

    def source(self, data_dir: str, table: str) -> DataFrame:
        if table == self.reads[0]:
            return super().source(data_dir, table)
        backlog_options = RunOptions(
            checkpoint=self.options.checkpoint, every=self.options.every
        )
        return open_stream(self.spark, data_dir, table, backlog_options)

    def writer(self, events: DataFrame, messages: DataFrame) -> DataStreamWriter:
        backlog = messages.filter(F.col("topic").isin(*TOPICS)).select(
            "sent_at",
            "topic",
            F.col("payload").cast("string"),
            F.struct(F.lit(0), "message_id", F.lit(0))
            .cast(_ARRIVAL_SCHEMA)
            .alias("arrival"),
        )
        routed = self.transform(events).unionByName(backlog, allowMissingColumns=True)
        return self.sink.writer(routed)


class DeadLetterRouter(AppendJob):
    """Writes all messages with raw payloads to `messages`, under `verdict=clean` or `verdict=dead`.

    Both partitions are written in a single pass over the topics and committed together.
    """

    table = "messages"
    schema = make_schema(
        TABLE_SCHEMAS["topic_messages"],
        reason=STRING,
        field_name=STRING,
        verdict=STRING,
    )

    def default_sink(self) -> StreamSink:
        return FileSink(self.path(self.table), partition_by=("verdict",))

    def transform(self, messages: DataFrame) -> DataFrame:
        verdict = F.when(F.col("reason").isNull(), "clean").otherwise("dead")
        return validate_messages(messages).withColumn("verdict", verdict)

    def result(self) -> DataFrame:
        payload_bytes = F.zeroifnull(F.length("payload")).alias("payload_bytes")
        dead_letters = super().result().filter(F.col("verdict") == "dead")
        return dead_letters.select(
            "message_id", "topic", "reason", "field_name", payload_bytes
        )

    def clean(self) -> DataFrame:
        valid_messages = super().result().filter(F.col("verdict") == "clean")
        return valid_messages.select(*TABLE_SCHEMAS["topic_messages"].names)

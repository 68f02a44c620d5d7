"""Kafka and directory-backed brokers for the topics between the router and its consumers.

Each broker is a sink for routed events and a source of messages in the `topic_messages` schema.
Routed events have an `arrival` column that orders them within a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from boardwatch.folders import AtomicFolder
from boardwatch.functions.times import EPOCH, instant, to_utc_ntz
from boardwatch.operators.joins import LookupJoin, is_broadcastable
from boardwatch.operators.parsing import parse_leniently
from boardwatch.operators.wire import is_result
from boardwatch.options import Connections, RunOptions
from boardwatch.schemas import LONG, STRING, TIMESTAMP_NTZ, TOPICS, make_schema
from boardwatch.sinks.tables import AppendTable, VersionedStore

EARLIEST = "earliest"
LATEST = "latest"

ROUTED_EVENT_SCHEMA = make_schema(
    intake_id=LONG, sent_at=TIMESTAMP_NTZ, topic=STRING, payload=STRING
)

_POSITION_SCHEMA = make_schema(topic=STRING, skip_through=LONG)

# Maximum partitions per topic, used to encode a Kafka offset and partition in one message ID.
_MAX_PARTITIONS = 2**16


def create_broker(options: RunOptions) -> KafkaBroker | FolderBroker | None:
    """Create the configured broker, if any. Kafka takes precedence over a folder broker."""
    if kafka_options := Connections.of(options).kafka:
        return KafkaBroker(kafka_options)
    return FolderBroker(options.topics) if options.topics else None


def parse_start_time(start: str) -> datetime | None:
    """Parse an ISO timestamp into a naive UTC datetime. Return None for 'earliest' and 'latest'."""
    if start in (EARLIEST, LATEST):
        return None
    start_time = datetime.fromisoformat(start)
    return (
        start_time.astimezone(UTC).replace(tzinfo=None)
        if start_time.tzinfo
        else start_time
    )


def filter_from_start_position(
    messages_df: DataFrame, read_log: Callable[[], DataFrame], options: RunOptions
) -> DataFrame:
    """Filter out messages that precede each topic's start position in the existing log.

    A timestamp resolves to the topic's first message sent at or after it, so older messages that
    arrived later are included. Positions are resolved on the first run and saved in the checkpoint.
    """
    spark = messages_df.sparkSession
    checkpoint = AtomicFolder(spark, options.checkpoint)
    position_store = VersionedStore(spark, checkpoint.child("start_positions"))
    if position_store.latest() is None:
        if options.start in (None, EARLIEST) or checkpoint.has("offsets"):
            return messages_df
        position_store.add(
            _resolve_start_positions(read_log(), options.start).write.parquet
        )

    positions_df = position_store.read(_POSITION_SCHEMA)
    min_position, can_broadcast = positions_df.agg(
        F.min("skip_through"), is_broadcastable(positions_df)
    ).first()
    if min_position is None:
        return messages_df
    # This simple predicate is pushed down to the scan, which can then skip entire files.
    filtered_df = messages_df.filter(F.col("message_id") > min_position)
    candidates_df = LookupJoin(filtered_df, ["topic"], can_broadcast).join(
        filtered_df, positions_df
    )
    is_skipped = (F.col("message_id") <= F.col("skip_through")).eqNullSafe(True)
    return candidates_df.filter(~is_skipped).select(*messages_df.columns)


def _resolve_start_positions(log_df: DataFrame, start: str) -> DataFrame:
    is_at_or_after_start = F.col("sent_at") >= instant(parse_start_time(start))
    first_message_id = F.min(F.when(is_at_or_after_start, F.col("message_id")))
    skip_through = F.coalesce(first_message_id - 1, F.max("message_id")).alias(
        "skip_through"
    )
    return log_df.groupBy("topic").agg(skip_through)


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as `batch=N/topic=NAME` partitions of one Parquet directory.

    As in a broker's log, message IDs follow arrival order rather than send time.
    """

    path: str

    def writer(self, routed_df: DataFrame) -> DataStreamWriter:
        log = self._log(routed_df.sparkSession)
        return routed_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: log.append_numbered(
                batch_id, batch_df, "message_id", "arrival"
            )
        )

    def read(
        self, spark: SparkSession, schema: StructType = ROUTED_EVENT_SCHEMA
    ) -> DataFrame:
        return self._log(spark).read().select(*schema.names)

    def subscribe(
        self,
        spark: SparkSession,
        reader: DataStreamReader,
        topics: Sequence[str],
        options: RunOptions,
    ) -> DataFrame:
        def to_messages(routed_df: DataFrame) -> DataFrame:
            subscribed_df = routed_df.filter(F.col("topic").isin(*topics))
            return subscribed_df.select(
                "message_id", "topic", "sent_at", F.col("payload").cast("binary")
            )

        log = self._log(spark)
        stream_df = to_messages(log.stream(reader))
        return filter_from_start_position(
            stream_df, lambda: to_messages(log.read()), options
        )

    def _log(self, spark: SparkSession) -> AppendTable:
        log_schema = make_schema(ROUTED_EVENT_SCHEMA, message_id=LONG)
        return AppendTable(spark, self.path, log_schema, partition_by=["topic"])


@dataclass(frozen=True)
class KafkaBroker:
    """A broker that uses Spark's `kafka` connector, which must be on the classpath.

    Kafka writes are at-least-once, so a topic may contain duplicate events after a failure.

    Attributes:
        connection: Connector options, such as `kafka.bootstrap.servers`.
    """

    connection: Mapping[str, str]

    def writer(self, routed_df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            to_kafka_records(batch_df).write.format("kafka").options(
                **self.connection
            ).save()

        return routed_df.writeStream.foreachBatch(write_batch)

    def read(
        self, spark: SparkSession, schema: StructType = ROUTED_EVENT_SCHEMA
    ) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self.consumer_options(TOPICS, EARLIEST)
        )
        messages_df = from_kafka_records(reader.load())
        return messages_df.withColumn(
            "payload", F.col("payload").cast("string")
        ).select(*schema.names)

    def subscribe(
        self,
        spark: SparkSession,
        reader: DataStreamReader,
        topics: Sequence[str],
        options: RunOptions,
    ) -> DataFrame:
        """Stream `topics`. The connector itself saves the starting offsets in the checkpoint."""
        kafka_options = self.consumer_options(topics, options.start or EARLIEST)
        return from_kafka_records(reader.load(format="kafka", **kafka_options)).drop(
            "intake_id"
        )

    def consumer_options(self, topics: Sequence[str], start: str) -> dict[str, str]:
        options = {
            **self.connection,
            "subscribe": ",".join(topics),
            "includeHeaders": "true",
        }
        start_time = parse_start_time(start)
        if start_time is None:
            return options | {"startingOffsets": start}
        return options | {
            "startingTimestamp": str((start_time - EPOCH) // timedelta(milliseconds=1)),
            "startingOffsetsByTimestampStrategy": LATEST,
        }


def to_kafka_records(routed_df: DataFrame) -> DataFrame:
    """Convert a batch of routed events to Kafka records.

    Results are keyed by game ID, and one task sends each game's results in arrival order, so a
    correction follows the result it corrects. Snapshots have no key, so a game that never ends
    cannot create a hot partition.
    """
    result_payload = F.when(is_result(), F.col("payload"))
    keyed_df = parse_leniently(
        routed_df, result_payload, make_schema(id=STRING)
    ).withColumnRenamed("id", "key")
    partition_key = F.when(F.col("key").isNull(), F.xxhash64("arrival")).otherwise(
        F.xxhash64("key")
    )
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("intake_id", "sent_at")
    ]
    value = F.col("payload").alias("value")
    sorted_df = keyed_df.repartition(partition_key).sortWithinPartitions("arrival")
    return sorted_df.select("topic", "key", value, F.array(headers).alias("headers"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    For records from other producers, `sent_at` falls back to the Kafka timestamp.
    """

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matching_headers, 0)["value"].cast("string")

    sent_at = F.coalesce(
        get_header("sent_at").try_cast(TIMESTAMP_NTZ), to_utc_ntz(F.col("timestamp"))
    )
    return records_df.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        "topic",
        sent_at.alias("sent_at"),
        F.col("value").alias("payload"),
        get_header("intake_id").try_cast(LONG).alias("intake_id"),
    )

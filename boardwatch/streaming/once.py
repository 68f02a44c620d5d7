"""Streaming deduplication of ended games, whose results may be delivered more than once.

Both jobs assume that `message_id` reflects arrival order, as it does in a broker's log.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import instant, to_utc_ntz
from boardwatch.operators.picks import last_row_per_key
from boardwatch.operators.timeline import Lag, RunningMax, Timeline
from boardwatch.operators.wire import decode, is_result
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    ENDED_TOPIC,
    LONG,
    RESULT_SCHEMA,
    RESULT_FIELDS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from boardwatch.session import cached, cut_lineage
from boardwatch.sinks.tables import AppendTable, VersionedStore
from boardwatch.streaming.homes import with_batch_time
from boardwatch.streaming.job import MergeJob

STATE_TTL_HOURS = 24.0
MAX_TIME_JUMP_HOURS = 6.0

_MESSAGE_SCHEMA = make_schema(
    make_schema(id=STRING, message_id=LONG, sent_at=TIMESTAMP_NTZ), RESULT_SCHEMA
)
_SEEN_ID_SCHEMA = make_schema(id=STRING, heard_at=TIMESTAMP_NTZ)
_LAST_MESSAGE_SCHEMA = make_schema(
    topic=STRING, id=STRING, sent_at=TIMESTAMP_NTZ, clock=TIMESTAMP_NTZ
)


def stream_ended_once(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Emit each ended game exactly once, skipping duplicates and games already in the index."""
    return ResultDeduplicator(spark, options).run(data_dir)


def stream_ended_once_expiring(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    memory_hours: float = STATE_TTL_HOURS,
    leap_hours: float = MAX_TIME_JUMP_HOURS,
) -> DataFrame:
    """Deduplicate ended games with bounded state, routing late messages to a side output.

    Returns the emitted and side-output messages, tagged with `disposition`. A single message more
    than `leap_hours` ahead of the others does not advance the job's event-time clock.
    """
    state_ttl = timedelta(hours=memory_hours)
    max_time_jump = timedelta(hours=leap_hours)
    return ExpiringResultDeduplicator(spark, options, state_ttl, max_time_jump).run(
        data_dir
    )


class ResultDeduplicator(MergeJob):
    """Appends each game's first message to `first_results`, keeping all ids in state indefinitely.

    The index is streamed into the same state as the messages, so it is read once rather than per
    batch. An aggregation is used because `dropDuplicates` keeps an arbitrary row within a batch and
    shuffles all duplicates of a game to one task.
    """

    reads = ("topic_messages", "ended_docs")
    topics = (ENDED_TOPIC,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.first_results = AppendTable(
            spark, self.path("first_results"), _MESSAGE_SCHEMA
        )

    def prepare(self, messages: DataFrame, ended_docs: DataFrame) -> DataFrame:
        occurrences = _decode_results(messages).unionByName(
            ended_docs.select("id"), allowMissingColumns=True
        )
        is_first_batch = F.min("batch_time") == F.max("batch_time")
        is_indexed = F.bool_or(F.col("message_id").isNull())
        updated_games = (
            with_batch_time(occurrences.filter(F.col("id").isNotNull()))
            .groupBy("id")
            .agg(
                F.min_by(F.struct(*_MESSAGE_SCHEMA.names[1:]), "message_id").alias(
                    "first"
                ),
                (is_first_batch & ~is_indexed).alias("is_new"),
            )
        )
        return updated_games.filter("is_new").select("id", "first.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.first_results.append(batch_id, batch)

    def is_applied(self, batch_id: int) -> bool:
        return self.first_results.has(batch_id)

    def result(self) -> DataFrame:
        return self.first_results.read()


class ExpiringResultDeduplicator(MergeJob):
    """Appends each game's first message to `emitted` and evicts ids not seen for `state_ttl`.

    The event-time clock is the latest trusted `sent_at` so far. A timestamp is trusted if the
    previous message is for a different game and was sent at most `max_time_jump` earlier. A single
    outlier therefore never advances the clock, while after a real outage the second game does.
    Messages more than `max_time_jump` ahead of processing time go to `early`.

    A message more than `state_ttl` behind the clock could duplicate an evicted game, so it goes to
    `late`; an exact duplicate is therefore never emitted twice. A watermark would silently drop
    those messages and advance only between batches, whereas this clock is independent of batching.
    """

    topics = (ENDED_TOPIC,)

    def __init__(
        self,
        spark: SparkSession,
        options: RunOptions,
        state_ttl: timedelta,
        max_time_jump: timedelta,
    ):
        super().__init__(spark, options)
        self._memory = state_ttl
        self._leap = max_time_jump
        self.emitted = AppendTable(spark, self.path("emitted"), _MESSAGE_SCHEMA)
        self.late = AppendTable(spark, self.path("late"), _MESSAGE_SCHEMA)
        self.early = AppendTable(spark, self.path("early"), _MESSAGE_SCHEMA)
        self.remembered = VersionedStore(spark, self.path("remembered"))
        self.last_message = VersionedStore(spark, self.path("last_message"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        results = with_batch_time(
            _decode_results(messages).filter(F.col("id").isNotNull())
        )
        is_early = F.col("sent_at") > to_utc_ntz(F.col("batch_time")) + self._leap
        return results.select(
            "topic", *_MESSAGE_SCHEMA.names, is_early.alias("is_early")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as results:
            self.early.append(batch_id, results.filter("is_early"))
            with_clock = cut_lineage(
                self._with_clock(results.filter(~F.col("is_early")))
            )
        last_message = cut_lineage(
            last_row_per_key(with_clock, ["topic"], ["message_id"]).select(
                *_LAST_MESSAGE_SCHEMA.names
            )
        )
        messages = with_clock.filter(F.col("message_id").isNotNull())
        self.late.append(batch_id, messages.filter(self._is_forgotten("sent_at")))

        # Ids loaded from state have a null message_id, so they sort before the batch's messages.
        occurrences = (
            messages.filter(~self._is_forgotten("sent_at"))
            .withColumn("heard_at", F.greatest("clock", "sent_at"))
            .unionByName(
                self.remembered.read(_SEEN_ID_SCHEMA), allowMissingColumns=True
            )
        )
        by_game = Timeline.of(occurrences, ["id"], ["message_id"])
        with_last_seen = by_game.scan(latest=RunningMax("heard_at")).scan(
            last_heard=Lag("latest")
        )
        is_first = F.col("last_heard").isNull() | self._is_forgotten("last_heard")
        self.emitted.append(
            batch_id,
            with_last_seen.rows.filter(F.col("message_id").isNotNull() & is_first),
        )

        if not self.remembered.has(batch_id):
            current_clock = instant(last_message.agg(F.max("clock")).first()[0]).alias(
                "clock"
            )
            seen_ids = by_game.rows.groupBy("id").agg(
                F.max("heard_at").alias("heard_at"), current_clock
            )
            unexpired_ids = seen_ids.filter(~self._is_forgotten("heard_at")).drop(
                "clock"
            )
            self.remembered.add(unexpired_ids.write.parquet, batch_id)
        self.last_message.add(last_message.write.parquet, batch_id)

    def is_applied(self, batch_id: int) -> bool:
        return self.last_message.has(batch_id)

    def result(self) -> DataFrame:
        tables = {"emitted": self.emitted, "late": self.late, "early": self.early}
        outputs = [
            table.read().withColumn("disposition", F.lit(name))
            for name, table in tables.items()
        ]
        return reduce(DataFrame.union, outputs)

    def _with_clock(self, results: DataFrame) -> DataFrame:
        """Prepend the last message from earlier batches and add the running event-time `clock`."""
        last_message = self.last_message.read(_LAST_MESSAGE_SCHEMA).withColumnRenamed(
            "clock", "carried"
        )
        timeline = Timeline.of(
            results.unionByName(last_message, allowMissingColumns=True),
            ["topic"],
            ["message_id"],
        )
        is_within_max_jump = F.col("sent_at") <= F.col("before.sent_at") + self._leap
        trusted_time = F.when(
            is_within_max_jump & (F.col("before.id") != F.col("id")), F.col("sent_at")
        )
        with_previous = timeline.scan(before=Lag(F.struct("id", "sent_at")))
        with_clock = with_previous.scan(
            clock=RunningMax(F.coalesce("carried", trusted_time))
        )
        return with_clock.rows.select("topic", *_MESSAGE_SCHEMA.names, "clock")

    def _is_forgotten(self, time_col: str) -> Column:
        return (F.col(time_col) < F.col("clock") - self._memory).eqNullSafe(True)


def _decode_results(messages: DataFrame) -> DataFrame:
    return decode(messages.filter(is_result()), "id", *RESULT_FIELDS)

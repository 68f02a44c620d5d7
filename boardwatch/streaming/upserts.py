"""Upsert jobs that keep one current row per game, for ended games and the live board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import to_day
from boardwatch.operators.picks import last_row_per_key
from boardwatch.operators.wire import SEND_ORDER, decode, is_result, is_snapshot
from boardwatch.options import RunOptions
from boardwatch.schemas import (
    DATE,
    ENDED_TOPIC,
    LONG,
    RATINGS,
    RESULT_SCHEMA,
    RESULT_FIELDS,
    SIDES,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    select_fields,
    make_schema,
)
from boardwatch.session import cached
from boardwatch.sinks.tables import (
    AppendTable,
    DayPartitionedTable,
    PublishedTable,
    VersionedStore,
)
from boardwatch.sources.tables import read_games
from boardwatch.streaming.homes import (
    split_rows_and_games,
    with_partition_day,
    union_rows_and_games,
    aggregate_by_game,
)
from boardwatch.streaming.job import MergeJob

_GAME_SCHEMA = make_schema(
    make_schema(id=STRING),
    RESULT_SCHEMA,
    origin=STRING,
    sent_at=TIMESTAMP_NTZ,
    message_id=LONG,
)

# Batch id reserved for the initial load.
_SEED = -1

_BOARD_FIELDS = ("speed", *SIDES, *RATINGS)
_BOARD_SCHEMA = make_schema(
    make_schema(id=STRING),
    select_fields(RESULT_SCHEMA, *_BOARD_FIELDS),
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    snapshots=LONG,
)


def ended_games_upsert(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Upsert the results stream into the indexed games, deduplicating and applying corrections."""
    job = EndedGameUpserter(spark, options)
    job.seed(read_games(spark, data_dir))
    return job.run(data_dir)


def live_board_upsert(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Maintain a table of games in progress, upserting on each snapshot and deleting on a result."""
    return LiveBoard(spark, options).run(data_dir)


class EndedGameUpserter(MergeJob):
    """Upserts each game's most recently sent result into `games`; null ids are quarantined.

    `origin` records whether a game was only in the index ('kept'), only in the topic ('inserted')
    or in both ('updated'). `games` is partitioned by each game's partition day, which for an
    indexed game is its document's creation date.
    """

    topics = (ENDED_TOPIC,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.games = DayPartitionedTable(
            spark, self.path("games"), make_schema(_GAME_SCHEMA, day=DATE)
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), TABLE_SCHEMAS["topic_messages"]
        )
        self._indexed = AppendTable(
            spark, self.path("indexed_homes"), make_schema(id=STRING, day=DATE)
        )

    def seed(self, games: DataFrame) -> None:
        """Seed a new table from the index. `sent_at` is null, so any message takes precedence."""
        metadata_cols = {
            "sent_at": F.lit(None),
            "message_id": F.lit(None),
            "origin": F.lit("kept"),
        }
        self.games.rewrite(
            _SEED, [], games.withColumns(metadata_cols | {"day": to_day("created_at")})
        )
        if not self._indexed.has(_SEED):
            self._indexed.append(_SEED, self.games.read())

    def prepare(self, messages: DataFrame) -> DataFrame:
        with_raw_payload = messages.filter(is_result()).withColumn(
            "raw", F.col("payload")
        )
        results = decode(with_raw_payload, "id", *RESULT_FIELDS)
        quarantine_payload = F.when(F.col("id").isNull(), F.col("raw"))
        send_times = decode(messages.filter(is_result()), "id").select("id", "sent_at")
        partition_candidates = send_times.unionByName(
            self._indexed.stream(), allowMissingColumns=True
        )
        game_partitions = aggregate_by_game(
            partition_candidates,
            F.coalesce("day", to_day("sent_at")),
            rank=F.isnull("day"),
        )
        return union_rows_and_games(
            results.withColumn("payload", quarantine_payload).drop("raw"),
            game_partitions,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            results, game_partitions = split_rows_and_games(batch)
            self.quarantine.append(batch_id, results.filter(F.col("id").isNull()))
            valid_results = results.filter(F.col("id").isNotNull()).withColumn(
                "origin", F.lit("inserted")
            )
            self.games.merge(
                batch_id,
                with_partition_day(valid_results.drop("payload"), game_partitions),
                self._latest,
            )

    def is_applied(self, batch_id: int) -> bool:
        return self.games.has(batch_id)

    def result(self) -> DataFrame:
        return self.games.read().select("id", *RESULT_FIELDS, "origin", "message_id")

    @staticmethod
    def _latest(games: DataFrame) -> DataFrame:
        origin = F.when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
            "updated"
        )
        return last_row_per_key(games, ["id"], SEND_ORDER, origin=origin)


class LiveBoard(MergeJob):
    """Overwrites `board` after each batch, applying the changes for the games in that batch.

    Spark's state store tracks which games have ended, so a snapshot arriving after the result
    cannot reinsert a game. The board itself holds only games in progress, so it stays small.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()):
        super().__init__(spark, options)
        self.board = PublishedTable(spark, self.path("board"))
        self._versions = VersionedStore(spark, self.path("board_versions"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        games = decode(
            messages.filter(is_snapshot() | is_result()), "id", *_BOARD_FIELDS
        )
        # Any game with a result is deleted, so the other aggregates do not need to filter by topic.
        state = (
            games.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(
                F.max_by(F.struct(*_BOARD_FIELDS), F.struct(*SEND_ORDER)).alias(
                    "latest"
                ),
                F.min("sent_at").alias("first_seen"),
                F.max("sent_at").alias("last_seen"),
                F.count("*").alias("snapshots"),
                F.bool_or(is_result()).alias("ended"),
            )
        )
        return state.select("*", "latest.*").select(*_BOARD_SCHEMA.names, "ended")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            unchanged = self.result().join(updates, "id", "left_anti")
            board = unchanged.unionByName(updates.filter(~F.col("ended")).drop("ended"))
            self._versions.add(self.board.write(board).write.parquet, batch_id)

    def is_applied(self, batch_id: int) -> bool:
        return self._versions.has(batch_id)

    def result(self) -> DataFrame:
        return self._versions.read(_BOARD_SCHEMA)

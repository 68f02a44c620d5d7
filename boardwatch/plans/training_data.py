"""Jobs that load, export, split and encode the classifier's training data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.chess import rating_from_text, has_known_ratings
from boardwatch.functions.csv_text import split_csv_fields, split_csv_lines, csv_value
from boardwatch.models.dictionaries import Dictionaries
from boardwatch.models.examples import SEED, has_valid_label, split_by_game, with_label
from boardwatch.operators.joins import lookup
from boardwatch.options import RunOptions
from boardwatch.schemas import RATINGS, SIDES
from boardwatch.session import (
    get_shuffle_partitions,
    materialize_as_parquet,
    run_concurrently,
)
from boardwatch.sinks.tables import publish
from boardwatch.sources.tables import read_for_parsing, read_games, read_table
from boardwatch.sources.training import publish_training_csv

LOADED_COLUMNS = ("id", "opening_name", "winner", *RATINGS)
EXPORTED_COLUMNS = ("id", "speed", *SIDES, *RATINGS, "opening_name", "winner")
MERGED_COLUMNS = ("id", *RATINGS, "winner")

# Lines from files above this size are repartitioned so their fields are parsed in parallel.
LARGE_FILE_BYTES = 2**20


def training_csv_load(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Load CSV files into `training_rows` as strings, using each file's own header.

    Rows whose field count differs from the header's are flagged as malformed. A value is null if
    its field is empty, its line is too short or its file lacks the column.
    """
    return publish(
        _read_csv_rows(spark, data_dir), f"{options.folder(spark)}/training_rows"
    )


def training_csv_export(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Export ended games with ratings and a valid label to `training_csv`, and read them back."""
    path = f"{options.folder(spark)}/training_csv"
    return publish_training_csv(
        _read_exported_games(spark, data_dir), path, line_breaks=True
    )


def training_set_merge(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Merge existing training games, new CSV files and the ended index into the next training CSV.

    Valid rows are deduplicated by id. `training_set` gets one row for each game whose duplicates
    all agree on winner and ratings, with the row count in `copies`. Rows without an id cannot be
    matched and are not deduplicated. Invalid and conflicting rows go to `quarantine` with their
    `source` and `reason`. Returns the training set as read back from the CSV.
    """
    output_dir = options.folder(spark)
    candidates = materialize_as_parquet(_build_training_candidates(spark, data_dir))
    parsed_ratings = {
        name: rating_from_text(F.col(name)).cast("string") for name in RATINGS
    }
    valid = candidates.filter(F.col("reason").isNull()).withColumns(parsed_ratings)

    value_struct = F.struct(*MERGED_COLUMNS[1:])
    games = materialize_as_parquet(
        valid.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(value_struct).alias("facts"),
            F.count("*").alias("copies"),
            (F.min(value_struct) == F.max(value_struct)).alias("agree"),
        )
    )
    null_id_rows = valid.filter(F.col("id").isNull()).select(*MERGED_COLUMNS, F.lit(1))
    merged = games.filter("agree").select("id", "facts.*", "copies").union(null_id_rows)

    conflicting = lookup(
        valid, games.filter(~F.col("agree")).select("id"), ["id"], "left_semi"
    )
    rejected = candidates.dropna(subset="reason").unionByName(
        conflicting.withColumn("reason", F.lit("disagreeing"))
    )
    written, _ = run_concurrently(
        spark,
        lambda: publish_training_csv(
            merged, f"{output_dir}/training_set", line_breaks=False
        ),
        lambda: publish(rejected, f"{output_dir}/quarantine"),
    )
    return written.withColumn("copies", F.col("copies").cast("long"))


def train_test_split_by_game(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    seed: int = SEED,
) -> DataFrame:
    """Split the training games 80/20 by id hash and write them to `sets`, partitioned by split.

    No game appears in both splits, and adding games does not reassign existing ones.
    """
    games = read_table(spark, data_dir, "training_games").select(
        "id", "winner", *RATINGS
    )
    return publish(split_by_game(games, seed), f"{options.folder(spark)}/sets", "split")


def label_and_rating_index(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Index the raw winners and ratings alphabetically and write the mappings to `dictionaries`.

    Ratings are sorted as strings, so '10000' comes before '999'.
    """
    games = read_table(spark, data_dir, "training_games")
    dictionaries = Dictionaries.fit(games, ["winner", *RATINGS])
    return publish(dictionaries.entries, f"{options.folder(spark)}/dictionaries")


def live_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each live document as a feature vector, and flag ratings unseen in training."""
    dictionaries = Dictionaries.fit(
        read_table(spark, data_dir, "training_games"), RATINGS
    )
    documents = read_table(spark, data_dir, "live_docs").select("doc_id", *RATINGS)
    return dictionaries.encode(documents, RATINGS).select(
        "doc_id",
        F.array([F.col(f"{name}_index").cast("double") for name in RATINGS]).alias(
            "features"
        ),
        *[F.col(f"{side}_rating_unseen").alias(f"{side}_unseen") for side in SIDES],
    )


def _read_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    small_file_lines = _lines(
        read_for_parsing(spark, data_dir, "training_files").filter(~is_large)
    )
    large_file_lines = _lines(
        read_table(spark, data_dir, "training_files").filter(is_large)
    )
    lines = small_file_lines.union(
        large_file_lines.repartition(get_shuffle_partitions(spark))
    )
    return lines.withColumn("fields", split_csv_fields(F.col("line"))).select(
        "file_id",
        "row_no",
        *[
            csv_value(F.get("fields", F.col(name) - 1)).alias(name)
            for name in LOADED_COLUMNS
        ],
        (F.size("fields") == F.col("width")).alias("well_formed"),
    )


def _read_exported_games(spark: SparkSession, data_dir: str) -> DataFrame:
    games = with_label(read_games(spark, data_dir))
    valid = games.filter((F.col("id") != "") & has_known_ratings() & has_valid_label())
    return valid.withColumn("winner", F.col("label")).select(
        [
            F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in EXPORTED_COLUMNS
        ]
    )


def _build_training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three sources and add a rejection `reason`, which is null for valid rows."""
    sources = {
        "training_games": read_table(spark, data_dir, "training_games"),
        "training_files": _read_csv_rows(spark, data_dir),
        "ended_docs": _read_exported_games(spark, data_dir),
    }
    candidates = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            with_label(df).withColumn("source", F.lit(name))
            for name, df in sources.items()
        ],
    )
    white_rating, black_rating = (rating_from_text(F.col(name)) for name in RATINGS)
    reason = (
        F.when(~F.col("well_formed"), "ragged")
        .when(~has_valid_label(), "bad_winner")
        .when(white_rating.isNull() | black_rating.isNull(), "bad_rating")
        .when(F.col("id").rlike("[\r\n]"), "bad_id")
    )
    return candidates.select(
        *("source", "file_id", "row_no"),
        F.nullif("id", F.lit("")).alias("id"),
        *RATINGS,
        F.col("label").alias("winner"),
        reason.alias("reason"),
    )


def _lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines, each with its header's `width` and column positions."""
    with_lines = files.select(
        "file_id", split_csv_lines(F.col("content")).alias("lines")
    )
    with_header = with_lines.withColumn(
        "header", F.transform(split_csv_fields(F.get("lines", 0)), csv_value)
    )
    positions = [
        F.array_position("header", name).cast("int").alias(name)
        for name in LOADED_COLUMNS
    ]
    return (
        with_header.select(
            "file_id", "lines", F.size("header").alias("width"), *positions
        )
        .select("*", F.posexplode("lines").alias("row_no", "line"))
        .filter(F.col("row_no") > 0)
        .drop("lines")
    )

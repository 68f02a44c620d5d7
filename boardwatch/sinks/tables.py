"""Directory-backed tables with three write modes: overwrite, append and day partition overwrite.

Every write is staged in a hidden directory and renamed on completion. A failure at any point
therefore leaves no partially written table, and a replayed micro-batch is skipped because its
directory already exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from boardwatch.folders import AtomicFolder, Writer
from boardwatch.operators.joins import lookup
from boardwatch.operators.literals import empty_table
from boardwatch.schemas import LONG, select_fields, make_schema
from boardwatch.session import cached, cut_lineage, get_shuffle_partitions

# Retain this many versions, since active readers may still be using superseded ones.
RETAINED_VERSIONS = 3

_PUBLISHED_MARKER = "_published"
_NEXT_ID_FILE = "_next_id"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class VersionedStore:
    """Stores a model or job state in `version=N` directories. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = AtomicFolder(spark, path)

    def numbers(self) -> list[int]:
        return sorted(map(int, self._folder.values_of("version")))

    def has(self, number: int) -> bool:
        """Return whether the given version or a later one has been written."""
        return any(version >= number for version in self.numbers())

    def latest(self) -> str | None:
        versions = self.numbers()
        return self._folder.child(f"version={versions[-1]}") if versions else None

    def add(self, write_fn: Writer, number: int | None = None) -> str:
        """Write version `number` (by default the next one) with `write_fn` and return its path."""
        versions = self.numbers()
        versions.append(max(versions, default=-1) + 1 if number is None else number)
        path = self._folder.create(f"version={versions[-1]}", write_fn)
        for expired_version in versions[:-RETAINED_VERSIONS]:
            self._folder.retire(f"version={expired_version}")
        return path

    def read(self, schema: StructType) -> DataFrame:
        """Read the current version as Parquet, or return an empty DataFrame if none exists."""
        if path := self.latest():
            return self._spark.read.schema(schema).parquet(path)
        return empty_table(self._spark, schema)


class PublishedTable:
    """A table that is fully overwritten on each write. Its path exposes only the current rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = AtomicFolder(spark, path)
        self._parent, self._name = self._table.parent_and_name()

    def replace(self, write_fn: Writer) -> str:
        """Overwrite the table using `write_fn`. Fail if the path holds unpublished data."""
        if self._table.names() and not self._table.has(_PUBLISHED_MARKER):
            raise FileExistsError(
                f"{self._table.path} holds files that no job has published."
            )

        def write_with_marker(path: str) -> None:
            write_fn(path)
            AtomicFolder(self._spark, path).write_text(_PUBLISHED_MARKER, "")

        return self._parent.replace(self._name, write_with_marker)

    def write(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write `rows` as Parquet and read them back."""
        output_path = self.replace(rows.write.partitionBy(*partition_by).parquet)
        return (
            self._spark.read.schema(rows.schema)
            .parquet(output_path)
            .select(*rows.columns)
        )


def publish(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read them back."""
    return PublishedTable(rows.sparkSession, path).write(rows, *partition_by)


class AppendTable:
    """An append-only table with one standard `batch=N` partition per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        form: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._form = form
        self._partition_by = partition_by
        self._folder = AtomicFolder(spark, path)

    def has(self, batch_id: int) -> bool:
        return self._folder.has(f"batch={batch_id}")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        if not self.has(batch_id):
            self._folder.create(f"batch={batch_id}", self._writer(rows))

    def append_numbered(
        self, batch_id: int, rows: DataFrame, id_col: str, *order: str
    ) -> None:
        """Append with a unique `id_col` that increases across batches and by `order` within each.

        Each task assigns IDs to its own range partition, so the IDs are not consecutive.
        """
        if self.has(batch_id):
            return
        previous_batch_id = max(map(int, self._folder.values_of("batch")), default=None)
        start_id = 0
        if previous_batch_id is not None:
            start_id = int(
                self._folder.read_text(f"batch={previous_batch_id}/{_NEXT_ID_FILE}")
            )

        def write_batch(path: str) -> None:
            row_count = rows.count()
            row_index = F.monotonically_increasing_id() % 2**_ROW_BITS
            row_id = (
                start_id + F.spark_partition_id().cast("long") * row_count + row_index
            )
            sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
            self._writer(sorted_df.withColumn(id_col, row_id))(path)
            batch_dir = AtomicFolder(self._spark, path)
            num_partitions = get_shuffle_partitions(rows.sparkSession)
            batch_dir.date_files_by_name()
            batch_dir.write_text(
                _NEXT_ID_FILE, str(start_id + num_partitions * row_count)
            )

        with cached(rows):
            self._folder.create(f"batch={batch_id}", write_batch)

    def read(self) -> DataFrame:
        if not self._folder.has("."):
            return empty_table(self._spark, self._schema)
        return self._load(self._spark.read)

    def stream(self, reader: DataStreamReader | None = None) -> DataFrame:
        """Read the table's existing and future batches as a stream."""
        self._folder.ensure_exists()
        return self._load(reader or self._spark.readStream)

    def _writer(self, rows: DataFrame) -> Writer:
        writer = rows.select(*self._schema.names).write.format(self._form)
        return writer.partitionBy(*self._partition_by).save

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Spark returns partition columns last, regardless of their position in the declared schema.
        data_cols = [
            name for name in self._schema.names if name not in self._partition_by
        ]
        read_schema = select_fields(
            make_schema(self._schema, batch=LONG),
            *data_cols,
            "batch",
            *self._partition_by,
        )
        return reader.load(self.path, self._form, read_schema).select(
            *self._schema.names
        )


class DayPartitionedTable:
    """A Parquet table partitioned by `day`. Each batch overwrites only the affected partitions.

    New partitions are committed together under `_batches`, then moved into place one at a time. If
    the job is interrupted, the table stays readable and the next `has` call completes the moves.

    Args:
        order: Columns to sort by within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._order = order
        self._folder = AtomicFolder(spark, path)
        self._batches = VersionedStore(spark, self._folder.child("_batches"))

    def has(self, batch_id: int) -> bool:
        """Return whether the given batch or a later one has been written.

        Only the writing job may call this, because it also completes pending partition moves.
        """
        self._move_into_place()
        return self._batches.has(batch_id)

    def days(self) -> set[date]:
        return set(map(date.fromisoformat, self._folder.values_of("day")))

    def read(
        self, days: Iterable[date] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the partitions for `days` (all by default), semi-joined to `keys_df` if given."""
        paths = [self._folder.path] if self._folder.has(".") else []
        if days is not None:
            partition_names = filter(self._folder.has, (f"day={day}" for day in days))
            paths = list(map(self._folder.child, partition_names))
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        rows = reader.parquet(*paths)
        if keys_df is not None:
            rows = lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi")
        return rows.select(*self._schema.names)

    def rewrite(
        self, batch_id: int | None, days: Iterable[date], rows: DataFrame
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `days`.

        If `batch_id` is None, the next batch ID is used.
        """

        def write_partitions(path: str) -> None:
            # Unlike a repartition, a rebalance splits a skewed day across as many tasks as needed.
            rebalanced_df = rows.to(self._schema).hint("rebalance", "day")
            rebalanced_df.sortWithinPartitions("day", *self._order).write.partitionBy(
                "day"
            ).parquet(path)
            for day in days:
                AtomicFolder(self._spark, f"{path}/day={day}").ensure_exists()

        self._move_into_place()
        if batch_id is None or not self._batches.has(batch_id):
            self._batches.add(write_partitions, batch_id)
            self._move_into_place(is_own=True)

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `rows`. `combine_fn` must reduce to one row per key and accept its own output."""
        if self.has(batch_id):
            return
        rows = combine_fn(rows).select(*self._schema.names)
        if self.days():
            rows = cut_lineage(rows)
            rows = combine_fn(self.read(days_of(rows)).union(rows))
        self.rewrite(batch_id, [], rows)

    def replace(self, batch_id: int, rows: DataFrame, scope: DataFrame) -> None:
        """Delete the rows matching `scope` and insert `rows`. `scope` must have a `day` column."""
        if self.has(batch_id):
            return
        days = self.days()
        if days and (
            days := days & days_of(rows.select("day").union(scope.select("day")))
        ):
            unmatched_df = lookup(
                self.read(days), scope.distinct(), scope.columns, "left_anti"
            )
            rows = unmatched_df.unionByName(rows.select(*self._schema.names))
        self.rewrite(batch_id, days, rows)

    def _move_into_place(self, *, is_own: bool = False) -> None:
        if latest_path := self._batches.latest():
            committed_dir = AtomicFolder(self._spark, latest_path)
            for name in committed_dir.names():
                self._folder.move_in(committed_dir.child(name), name, is_own=is_own)


def days_of(rows: DataFrame, *time_cols: Column) -> set[date]:
    """Collect the distinct dates in `time_cols` (`day` by default). Triggers a Spark job."""
    days = F.array([time_col.cast("date") for time_col in time_cols or [F.col("day")]])
    return set(
        rows.select(F.explode(days).alias("day")).agg(F.collect_set("day")).first()[0]
    )

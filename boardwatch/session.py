"""Spark session setup, and helpers for storing intermediate data in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from boardwatch.folders import AtomicFolder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark delete unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-game state outgrows the heap, so store it in RocksDB on the executors' disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Batches and iterations repeat the same plans; these reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library-specific session settings: the broadcast join threshold in bytes, and the hot key
# threshold in rows, at or below which a key is never split across tasks.
BROADCAST_BYTES = "spark.boardwatch.broadcastBytes"
HOT_KEY_ROWS = "spark.boardwatch.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES: 32 * 2**20, HOT_KEY_ROWS: 5_000}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended settings; spark-submit supplies `master` if omitted."""
    builder = SparkSession.builder.appName("boardwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the value of a library-specific setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="boardwatch-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `cut_lineage`, but via Parquet so the planner sees the actual size.

    A checkpoint inherits Catalyst's size estimate. In a loop, joins multiply that estimate on each
    iteration until computing it takes longer than the job itself.
    """
    path = new_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def step_tables(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize_as_parquet` variant for loops: each table replaces the previous one."""
    folder = AtomicFolder(spark, new_scratch_dir(spark, "steps"))
    step_counter = count()

    def materialize(rows: DataFrame) -> DataFrame:
        step = next(step_counter)
        path = folder.create(f"step-{step}", rows.write.parquet)
        folder.retire(f"step-{step - 1}")
        return spark.read.schema(rows.schema).parquet(path)

    return materialize


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize_as_parquet` variant whose tables are deleted when the context exits."""
    folder = AtomicFolder(spark, new_scratch_dir(spark, "passing"))
    names = []

    def materialize(rows: DataFrame) -> DataFrame:
        names.append(f"table-{len(names)}")
        return spark.read.schema(rows.schema).parquet(
            folder.create(names[-1], rows.write.parquet)
        )

    try:
        yield materialize
    finally:
        for name in names:
            folder.retire(name)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the context.

    By default, shuffle files remain until the driver runs garbage collection, so they accumulate
    on disk across a job's steps. An explicit session setting is left unchanged.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply `func` to each item in a thread pool, so the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

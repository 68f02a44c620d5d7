"""Filesystem operations for the jobs, on any Hadoop-compatible storage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

Writer = Callable[[str], object]

# Data that a job replaces but did not write is archived in this subdirectory, which Spark ignores.
REPLACED_DIR = "_replaced"


class AtomicFolder:
    """A directory whose subdirectories are committed atomically.

    Like a streaming checkpoint, it requires atomic renames and a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._java_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the entries visible to Spark; empty if the directory does not exist yet."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return [name for name in names if _is_visible(name)]

    def values_of(self, column: str) -> list[str]:
        """Return the partition values from entries named `column=value`."""
        parts = (name.partition("=") for name in self.names())
        return [value for prefix, _, value in parts if prefix == column]

    def parent_and_name(self) -> tuple[AtomicFolder, str]:
        qualified_path = self._files.makeQualified(self._root)
        return (
            AtomicFolder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of each data file at or below the path."""
        return (status.getLen() for status in self._data_files())

    def date_files_by_name(self) -> None:
        """Set modification times in filename order, since file streams read the oldest first."""
        paths = [status.getPath() for status in self._data_files()]
        start_ms = time.time_ns() // 1_000_000 - len(paths)
        for mtime_ms, path in enumerate(
            sorted(paths, key=lambda path: path.getName()), start_ms
        ):
            self._files.setTimes(path, mtime_ms, -1)

    def parquet_columns(self, name: str) -> list[str]:
        """Read an entry's columns from one file; empty unless it is a complete Parquet table."""
        if not self._files.isFile(self._entry(name)):
            table_dir = AtomicFolder(self._spark, self.child(name))
            if table_dir.has("_temporary") and not table_dir.has("_SUCCESS"):
                return []
            entries = (
                entry
                for entry in table_dir.names()
                if "=" in entry or table_dir._is_parquet_file(entry)
            )
            return next(filter(None, map(table_dir.parquet_columns, entries)), [])
        if not name.endswith(".parquet"):
            return []
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        try:
            footer = reader_class.readFooter(self._files.getConf(), self._entry(name))
        except Py4JJavaError as error:
            if "is not a Parquet file" in str(error.java_exception):
                return []
            raise
        return [
            field.getName()
            for field in footer.getFileMetaData().getSchema().getFields()
        ]

    def ensure_exists(self) -> None:
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def stage(self, writer: Writer) -> str:
        """Call `writer` with a new hidden staging path and return that path."""
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        writer(staging_path)
        return staging_path

    def create(self, name: str, writer: Writer) -> str:
        """Write to a staging directory with `writer`, then atomically rename it to `name`."""
        self._commit(self.stage(writer), name)
        self._created.add(name)
        return self.child(name)

    def replace(self, name: str, writer: Writer) -> str:
        """Like `create`, but replace any existing entry with the same name."""
        return self.move_in(self.stage(writer), name, is_own=True)

    def move_in(self, path: str, name: str, *, is_own: bool = False) -> str:
        """Move the completed directory at `path` to `name`, deleting or archiving the old entry.

        Args:
            is_own: Whether this run wrote the directory and may therefore delete it with `retire`.
        """
        self.set_aside(name)
        self._commit(path, name)
        if is_own:
            self._created.add(name)
        return self.child(name)

    def set_aside(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise archive it under `_replaced`."""
        self.retire(name)
        if self.has(name):
            self._files.mkdirs(self._entry(REPLACED_DIR))
            self._commit(self.child(name), f"{REPLACED_DIR}/{name}@{time.time_ns()}")

    def retire(self, name: str) -> None:
        """Delete a subdirectory only if this instance created it."""
        if name in self._created:
            self._files.delete(self._entry(name), True)
            self._created.remove(name)

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        stream = self._files.create(self._java_path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._commit(staging_path, name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._java_path(self.child(name))

    def _is_parquet_file(self, name: str) -> bool:
        return name.endswith(".parquet") and self._files.isFile(self._entry(name))

    def _data_files(self) -> Iterator:
        listing = self._files.listFiles(self._root, True)
        while listing.hasNext():
            status = listing.next()
            if _is_visible(status.getPath().getName()):
                yield status

    def _commit(self, path: str, name: str) -> None:
        if self.has(name):
            raise FileExistsError(
                f"{self.child(name)} exists already; is another job writing?"
            )
        if not self._files.rename(self._java_path(path), self._entry(name)):
            raise OSError(f"Could not rename {path} to {name}.")


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))

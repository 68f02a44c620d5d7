"""Read and write token ids as flat binary files that a training loop can memory-map.

A folder contains shards in ascending `doc_id` order. Each shard has three little-endian files:

    NAME.ids      uint16 or uint32: the concatenated token ids of its documents
    NAME.offsets  uint64: each document's start offset in NAME.ids, plus the final end offset
    NAME.docs     int64: each document's `doc_id`

The Parquet table `manifest` lists each shard with its `base`, the total token count of all
preceding shards. It is written last and references only files from successful tasks, so failed or
duplicate task attempts are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from boardwatch.llm.arrays import slice_by_budget, split_text_batches, to_binary_array
from boardwatch.llm.tables import BATCH_BYTES, select_ids_and_texts
from boardwatch.llm.tokens import Tokenizer
from boardwatch.operators.literals import literal_table
from boardwatch.schemas import INT, LONG, STRING, make_schema

# `unnamed` counts the documents with a null `doc_id`, which sort first in a shard.
_SHARD_SCHEMA = make_schema(
    shard=INT, name=STRING, id_bytes=INT, documents=LONG, unnamed=LONG, tokens=LONG
)
MANIFEST_SCHEMA = make_schema(_SHARD_SCHEMA, base=LONG)

_IDS_PER_BATCH = 2**21


def write_token_files(docs: DataFrame, folder: str, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize all documents into a new `folder` and return its manifest.

    The folder must be accessible from every executor. Texts are range-partitioned by `doc_id` in
    one shuffle, and each task streams its partition to a shard. Only the shard totals, one row per
    task, are collected to compute the prefix sums.

    Null or empty text is encoded as just the end token, and long texts are not truncated. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    sort_keys = [F.asc_nulls_first("doc_id"), F.col("tie")]
    sorted_docs = (
        select_ids_and_texts(docs)
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(_write_shard, folder=folder, tokenizer=tokenizer)
    shards = sorted(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA).collect())
    base_offsets = accumulate((shard.tokens for shard in shards), initial=0)
    rows = [(*shard, base) for shard, base in zip(shards, base_offsets)]
    manifest = literal_table(docs.sparkSession, rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` is a binary column of little-endian
    uint32 values, regardless of their width on disk.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        partial(_read_shards, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    batches = split_text_batches(batches, BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    doc_count = null_id_count = token_count = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids_file.write(ids)
            offsets_file.write((token_count + offsets[1:]).astype("<u8"))
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            doc_count += len(batch)
            null_id_count += batch["doc_id"].null_count
            token_count += len(ids)
    row = (
        shard_id,
        name,
        tokenizer.id_type.itemsize,
        doc_count,
        null_id_count,
        token_count,
    )
    yield pa.record_batch([[value] for value in row], to_arrow_schema(_SHARD_SCHEMA))


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)

    def read_array(filename: str, dtype: np.dtype, start: int, stop: int) -> np.ndarray:
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            file.seek(start * dtype.itemsize)
            return np.frombuffer(
                file.read_buffer((stop - start) * dtype.itemsize), dtype
            )

    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        name = shard["name"]
        doc_count = shard["documents"]
        id_type = np.dtype(f"<u{shard['id_bytes']}")
        doc_ids = read_array(f"{name}.docs", np.dtype("<i8"), 0, doc_count)
        offsets = read_array(f"{name}.offsets", np.dtype("<u8"), 0, doc_count + 1).view(
            np.int64
        )
        for batch_slice in slice_by_budget(np.diff(offsets), _IDS_PER_BATCH):
            batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
            ids = read_array(
                f"{name}.ids", id_type, batch_offsets[0], batch_offsets[-1]
            )
            is_null_id = (
                np.arange(batch_slice.start, batch_slice.stop) < shard["unnamed"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[batch_slice], mask=is_null_id),
                    "start": shard["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(
                        ids.astype("<u4"), batch_offsets - batch_offsets[0]
                    ),
                }
            )


def _resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path.

    Local files are memory-mapped; remote files use range reads.
    """
    if "://" not in folder or folder.startswith("file:"):
        path = folder.removeprefix("file://").removeprefix("file:")
        return arrow_fs.LocalFileSystem(use_mmap=True), path
    return arrow_fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))

"""Compare fingerprints across a corpus without creating a Spark row per fingerprint.

Documents are hash-partitioned into blocks of a few megabytes. Each block sends its deduplicated
fingerprints in one packed message per bucket, so even a fingerprint found in a third of all
documents costs one entry per block. Buckets respond only for fingerprints received more than once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from boardwatch.llm.arrays import (
    from_binary_array,
    offsets_to_parent_indices,
    find_run_offsets,
    to_binary_array,
)

BLOCK_BYTES = 4 * 2**20

# Requests go from a block (`sender`) to a bucket (`receiver`); responses reverse the roles.
MESSAGE_SCHEMA = "sender int, receiver int, keys binary, values binary"


def partition_into_blocks(df: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Return (id, `text`) rows grouped by block, and the block count. Triggers a Spark job.

    Blocks are assigned by row hash, so task retries are deterministic and duplicate texts are
    distributed like any other rows. Use the same number of buckets as blocks.
    """
    spark = df.sparkSession
    total_bytes = (
        df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), 4 * spark.sparkContext.defaultParallelism
    )
    block_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks)).cast("int")
    return df.withColumn("block", block_id).groupBy("block"), num_blocks


def pack_messages(
    sender: int,
    receivers: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray | None = None,
) -> pa.Table:
    """Pack entries into one message per receiver. `values`, if given, must be 64-bit integers."""
    sort_indices = np.sort(receivers.astype(np.int64) << 32 | np.arange(len(keys))) & (
        2**32 - 1
    )
    offsets = find_run_offsets(receivers[sort_indices])
    num_messages = len(offsets) - 1
    return pa.table(
        {
            "sender": np.full(num_messages, sender, np.int32),
            "receiver": receivers[sort_indices[offsets[:-1]]].astype(np.int32),
            "keys": to_binary_array(keys[sort_indices], offsets),
            "values": (
                pa.nulls(num_messages, pa.binary())
                if values is None
                else to_binary_array(values[sort_indices], offsets)
            ),
        }
    )


def aggregate_shared_keys(
    messages_df: DataFrame, key_type: type, reducer: np.ufunc | None = None
) -> DataFrame:
    """Send each block the keys it shares with other blocks, with values aggregated by `reducer`."""

    def aggregate_bucket(bucket_key: tuple, messages: pa.Table) -> pa.Table:
        keys, offsets = from_binary_array(messages["keys"], key_type)
        sort_indices = np.argsort(keys)
        group_offsets = find_run_offsets(keys[sort_indices])
        group_sizes = np.diff(group_offsets)
        shared_indices = sort_indices[np.repeat(group_sizes > 1, group_sizes)]
        senders = messages["sender"].to_numpy()[
            offsets_to_parent_indices(offsets)[shared_indices]
        ]
        if reducer is None:
            return pack_messages(bucket_key[0].as_py(), senders, keys[shared_indices])
        aggregates = reducer.reduceat(
            from_binary_array(messages["values"], np.int64)[0][sort_indices],
            group_offsets[:-1],
        )
        values = np.repeat(aggregates[group_sizes > 1], group_sizes[group_sizes > 1])
        return pack_messages(
            bucket_key[0].as_py(), senders, keys[shared_indices], values
        )

    return messages_df.groupBy("receiver").applyInArrow(
        aggregate_bucket, MESSAGE_SCHEMA
    )


def resolve_global_values(
    responses: pa.Table, keys: np.ndarray, local_values: np.ndarray
) -> np.ndarray:
    """Return corpus-wide values for a block's sorted 64-bit `keys`, defaulting to `local_values`."""
    global_values = local_values.copy()
    indices = np.searchsorted(keys, from_binary_array(responses["keys"], np.uint64)[0])
    global_values[indices] = from_binary_array(responses["values"], np.int64)[0]
    return global_values

"""Detect data skew: hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.session import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

# Use enough buckets that hash collisions with a hot key have a negligible effect.
_BUCKETS_PER_PARTITION = 16

# Keep shards smaller than the target rows per task, since several may hash to the same partition.
_SHARDS_PER_SHARE = 4

# A stream cannot be counted ahead of time, so every key is split into this many shards.
_STREAM_SHARDS = 16


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The key hash buckets that exceed the target rows per task. Falsy if there are none.

    Counting by bucket instead of by key bounds the result size by the number of shuffle partitions,
    and makes the hot-key check a column expression that needs no join.

    Attributes:
        bucket: An expression for the hash bucket of a row's key.
        shards: The number of shards for each hot bucket.
    """

    bucket: Column
    shards: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per hash bucket. Triggers a Spark job for batch input."""
        if df.isStreaming:
            return cls(F.lit(0), {0: _STREAM_SHARDS})
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        # Hashes depend on the data type, which may differ in another table with the same keys.
        typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
        bucket = F.pmod(
            F.xxhash64(*typed_keys), num_partitions * _BUCKETS_PER_PARTITION
        ).cast("int")
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        threshold = max(
            sum(bucket_sizes.values()) / num_partitions,
            get_setting(spark, HOT_KEY_ROWS),
        )
        hot_sizes = {
            bucket_id: size
            for bucket_id, size in bucket_sizes.items()
            if size > threshold
        }
        return cls(
            bucket,
            {
                b: math.ceil(_SHARDS_PER_SHARE * hot_sizes[b] / threshold)
                for b in hot_sizes
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def is_hot(self) -> Column:
        return self.bucket.isin(*self.shards)

    def shard_count(self) -> Column:
        """Return the number of shards for a row's key, or 1 if the key is not hot."""
        shard_counts = F.map_from_arrays(
            F.lit(list(self.shards)), F.lit(list(self.shards.values()))
        )
        return F.when(self.is_hot(), shard_counts[self.bucket]).otherwise(1)

"""Joins from many rows to a table with few rows per key, safe for hot keys and large tables.

The table is broadcast if its measured size allows. Otherwise the rows of each hot key are salted
over several tasks, and only the table's rows for those keys are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.skew import HotKeys
from boardwatch.schemas import BINARY, STRING
from boardwatch.session import (
    BROADCAST_BYTES,
    cut_lineage,
    new_scratch_dir,
    get_setting,
    get_shuffle_partitions,
)

_BYTES_PER_FIELD = 16
_SALT_COLUMN = "_salt"

_HASH_COLUMN = "_hash"
_PAGE_ROWS = 256
_MAX_PUSHDOWN_KEYS = 1_000
_MAX_IN_LIST_SIZE = 10


def is_broadcastable(table: DataFrame) -> Column:
    """An aggregate over a table of flat columns: whether its bytes are within the limit."""
    texts = [field.name for field in table.schema if field.dataType in (STRING, BINARY)]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in texts),
        F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("long"),
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= get_setting(
        table.sparkSession, BROADCAST_BYTES
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table of flat columns against the broadcast limit. This runs a job."""
    return table.agg(is_broadcastable(table)).first()[0]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` onto `rows`; `how` is 'left', 'inner', 'left_semi' or 'left_anti'."""
    table = cut_lineage(table)
    return LookupJoin(rows, keys, broadcast=fits_broadcast(table)).join(
        rows, table, how
    )


class LookupJoin:
    """A way of joining on `keys` that is chosen once and can be used many times.

    Args:
        rows: The rows in which to look for hot keys, should that be needed.
        keys: The join columns, named alike on both sides.
        broadcast: What `fits_broadcast` says of the tables that will be joined.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], broadcast: bool):
        self._rows = rows
        self._keys = list(keys)
        self._broadcast = broadcast

    def join(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        if self._broadcast:
            return rows.join(F.broadcast(table), self._keys, how)
        return (
            self._salted(rows)
            .join(self._repeated(table), self._shuffle_keys, how)
            .drop(_SALT_COLUMN)
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Lay `rows` out as `join` needs them, so that a cached copy is never shuffled again."""
        if self._broadcast:
            return rows
        partitions = get_shuffle_partitions(rows.sparkSession)
        partitioned = self._salted(rows).repartition(partitions, *self._shuffle_keys)
        return partitioned.sortWithinPartitions(*self._shuffle_keys)

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys.of(self._rows, self._keys)

    @property
    def _shuffle_keys(self) -> list[str]:
        return [*self._keys, _SALT_COLUMN] if self._hot else self._keys

    def _salted(self, rows: DataFrame) -> DataFrame:
        if not self._hot or _SALT_COLUMN in rows.columns:
            return rows
        # A hash of the row, not a random number, so that a retried task salts alike.
        salt = F.pmod(F.xxhash64(*rows.columns), self._hot.shard_count())
        return rows.withColumn(_SALT_COLUMN, salt.cast("int"))

    def _repeated(self, table: DataFrame) -> DataFrame:
        if not self._hot:
            return table
        return table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._hot.shard_count() - 1))
        )


@dataclass(frozen=True, eq=False)
class StaticTable:
    """A table that is stored and measured once, and then joined onto batch after batch.

    It is sorted by a hash of its `keys` into small Parquet pages, so that a scan for a few keys
    reads one page for each.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> StaticTable:
        hashed = table.withColumn(_HASH_COLUMN, F.xxhash64(*keys))
        path = new_scratch_dir(table.sparkSession, "static")
        ordered = hashed.repartitionByRange(_HASH_COLUMN).sortWithinPartitions(
            _HASH_COLUMN
        )
        ordered.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
        rows = table.sparkSession.read.schema(hashed.schema).parquet(path)
        return cls(rows, list(keys), fits_broadcast(rows))

    def renamed(self, **names: str) -> StaticTable:
        keys = [names.get(key, key) for key in self.keys]
        return replace(self, rows=self.rows.withColumnsRenamed(names), keys=keys)

    def lookup_for(self, batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """A left join of the table onto `batch`, or onto rows that have been made from it.

        Few keys are pushed into the scan. More, if they may be broadcast, still spare a large table
        its shuffle: only their rows take part.
        """
        typed = [
            F.col(key).try_cast(self.rows.schema[key].dataType) for key in self.keys
        ]
        relevant, wanted = self.rows, batch.select(typed).toDF(*self.keys).distinct()
        hashes = [
            row[0]
            for row in wanted.select(F.xxhash64(*self.keys)).take(
                _MAX_PUSHDOWN_KEYS + 1
            )
        ]
        if len(hashes) <= _MAX_PUSHDOWN_KEYS:
            relevant = relevant.filter(_build_hash_filter(hashes))
        elif not self.is_small and fits_broadcast(wanted := cut_lineage(wanted)):
            relevant = relevant.join(F.broadcast(wanted), self.keys, "left_semi")
        return partial(
            LookupJoin(batch, self.keys, self.is_small).join,
            table=relevant.drop(_HASH_COLUMN),
        )


def _build_hash_filter(hashes: list[int]) -> Column:
    """A balanced tree of short lists, since Parquet skips pages by each value only in those."""
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return F.col(_HASH_COLUMN).isin(hashes)
    return _build_hash_filter(hashes[::2]) | _build_hash_filter(hashes[1::2])

"""Window functions that stay parallel on skewed keys.

A standard window shuffles all rows of a key to one task, so it is only used for keys measured to
be small enough. Rows of hot keys are range-partitioned by key and sort order into evenly sized
slices. Windows run within each slice, and a one-row summary of each slice is propagated to the
key's other slices as a carry value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardwatch.operators.skew import HotKeys
from boardwatch.session import cut_lineage, get_shuffle_partitions

_SLICE = "_slice"


@dataclass(frozen=True)
class _WindowOrdering:
    keys: Sequence[str]
    order: Sequence[str]

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def from_start(self, until: int = Window.currentRow) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, until)

    def from_end(self, until: int = Window.currentRow) -> WindowSpec:
        # Sort descending, since Spark recomputes an unbounded-following frame for every row.
        descending_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self.order)
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, until)


class WindowFunction(ABC):
    """Base class for functions that compute a row's value from preceding or following rows."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def summary(self, rows: _WindowOrdering) -> Column:
        """Return the aggregate expression that summarizes one slice."""

    @abstractmethod
    def carry(self, summary: Column, slices: _WindowOrdering) -> Column:
        """Return the value carried into a slice from the other slices' summaries."""

    @abstractmethod
    def result(self, rows: _WindowOrdering, carry: Column) -> Column:
        """Compute a row's result from its own slice and the carry value, which may be null."""


class Lag(WindowFunction):
    """The value in the preceding row; null in a key's first row."""

    def summary(self, rows):
        return F.max_by(self.value, F.struct(*rows.order))

    def carry(self, summary, slices):
        return F.lag(summary).over(slices.window())

    def result(self, rows, carry):
        return F.call_function("lag", self.value, F.lit(1), carry).over(rows.window())


class Lead(WindowFunction):
    """The value in the next row; null in a key's last row."""

    def summary(self, rows):
        return F.min_by(self.value, F.struct(*rows.order))

    def carry(self, summary, slices):
        return F.lead(summary).over(slices.window())

    def result(self, rows, carry):
        return F.call_function("lead", self.value, F.lit(1), carry).over(rows.window())


class RunningSum(WindowFunction):
    """The cumulative sum up to and including the current row; nulls count as 0."""

    def summary(self, rows):
        return F.sum(self.value)

    def carry(self, summary, slices):
        return F.sum(summary).over(slices.from_start(until=-1))

    def result(self, rows, carry):
        local_sum = F.sum(self.value).over(rows.from_start())
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))


class RunningCount(RunningSum):
    """The cumulative count of rows matching `condition`, or the 1-based row number if omitted."""

    def __init__(self, condition: Column | None = None):
        super().__init__(F.lit(1) if condition is None else condition.cast("int"))


class RunningMax(WindowFunction):
    """The maximum non-null value up to and including the current row."""

    def summary(self, rows):
        return F.max(self.value)

    def carry(self, summary, slices):
        return F.max(summary).over(slices.from_start(until=-1))

    def result(self, rows, carry):
        return F.greatest(F.max(self.value).over(rows.from_start()), carry)


class RemainingMin(WindowFunction):
    """The minimum non-null value from the current row through the key's last row."""

    def summary(self, rows):
        return F.min(self.value)

    def carry(self, summary, slices):
        return F.min(summary).over(slices.from_end(until=-1))

    def result(self, rows, carry):
        return F.least(F.min(self.value).over(rows.from_end()), carry)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered ascending within each key.

    Attributes:
        whole: Rows of the keys that are small enough for a single task.
        sliced: Rows of hot keys with their slice ID, or None if there are no hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        stored: bool = False,
    ) -> Timeline:
        """Build a timeline from `rows`. Nulls sort first; `order` should be unique within a key.

        The input is read several times, so it is checkpointed unless `stored` indicates that it is
        already materialized.
        """
        rows = rows if stored else cut_lineage(rows)
        hot_keys = HotKeys.of(rows, keys)
        if not hot_keys:
            return cls(keys, order, rows)
        num_slices = min(
            sum(hot_keys.shards.values()), get_shuffle_partitions(rows.sparkSession)
        )
        partitioned_df = rows.filter(hot_keys.is_hot()).repartitionByRange(
            num_slices, *keys, *order
        )
        # Range boundaries are sampled, so checkpoint to pin them before the slices are read twice.
        sliced_df = cut_lineage(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(keys, order, rows.filter(~hot_keys.is_hot()), sliced_df)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def gathered(self, order: Sequence[str]) -> Timeline:
        """Return a timeline that shuffles less data, for scans unaffected by ties in `order`.

        `order` must be a prefix of the current sort order; the remaining columns only served to
        balance the slices. Non-hot keys are repartitioned up front, so that window functions
        evaluate their inputs after the shuffle.
        """
        return replace(self, order=order, whole=self.whole.repartition(*self.keys))

    def scan(self, **functions: WindowFunction) -> Timeline:
        """Add a column for each window function. Chained calls can reference these columns."""
        key_ordering = _WindowOrdering(self.keys, self.order)
        result_cols = {
            name: func.result(key_ordering, F.lit(None))
            for name, func in functions.items()
        }
        sliced_df = None if self.sliced is None else self._scan_slices(functions)
        return replace(
            self, whole=self.whole.withColumns(result_cols), sliced=sliced_df
        )

    def _scan_slices(self, functions: dict[str, WindowFunction]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        row_ordering = _WindowOrdering(slice_keys, self.order)
        result_cols = {
            name: func.result(row_ordering, F.col("_carry")[name])
            for name, func in functions.items()
        }
        join_condition = [
            F.col(key).eqNullSafe(F.col("_for")[key]) for key in slice_keys
        ]
        return (
            self.sliced.repartitionById(
                get_shuffle_partitions(self.sliced.sparkSession), _SLICE
            )
            .join(F.broadcast(self._carries(functions)), join_condition, "left")
            .withColumns(result_cols)
            .drop("_for", "_carry")
        )

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Compute carry values for the keys that span multiple slices.

        Returns at most two rows per slice, since only its first and last key can cross a boundary.
        """
        slice_keys = [*self.keys, _SLICE]
        row_ordering = _WindowOrdering(slice_keys, self.order)
        slice_ordering = _WindowOrdering(self.keys, [_SLICE])
        summaries_df = self.sliced.groupBy(*slice_keys).agg(
            *[
                func.summary(row_ordering).alias(name)
                for name, func in functions.items()
            ]
        )
        carry_cols = [
            func.carry(F.col(name), slice_ordering).alias(name)
            for name, func in functions.items()
        ]
        return (
            summaries_df.select(
                F.struct(*slice_keys).alias("_for"),
                F.struct(*carry_cols).alias("_carry"),
                F.count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
            )
            .filter(F.col("_slices") > 1)
            .drop("_slices")
        )

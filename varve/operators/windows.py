"""Skew-aware ordered window functions for groups that are too large for one task.

A standard window sorts each group in a single task, so a hot key causes a straggler.
``OrderedGroups`` uses a standard window for small groups and range-partitions each hot group into
slices by sort key. The window then runs per slice. State that a slice needs from other slices, such
as the number of preceding rows, is aggregated into one row per slice and joined back.

The slice boundaries and per-slice rows are broadcast. Both are bounded by ``skew.MAX_SPLITS``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from varve.operators.skew import HotGroups, find_hot_groups
from varve.storage.scratch import materialize

_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"


class SlicedFunction(Protocol):
    """A window function that can be computed per slice and combined across a group."""

    def summarize(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that other slices need. ``sort_key`` orders its rows."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the other slices in its group."""

    def evaluate(self, carry_over: Column, row_window: WindowSpec) -> Column:
        """Compute the value for a row. ``carry_over`` is null for groups that weren't sliced."""


@dataclass(frozen=True)
class Lag:
    """The previous row's value, or null for the first row in a group."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def evaluate(self, carry_over: Column, row_window: WindowSpec) -> Column:
        has_previous = lag(lit(True)).over(row_window)
        return when(has_previous, lag(self.value).over(row_window)).otherwise(
            carry_over
        )


@dataclass(frozen=True)
class Lead:
    """The next row's value, or null for the last row in a group."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def evaluate(self, carry_over: Column, row_window: WindowSpec) -> Column:
        has_next = lead(lit(True)).over(row_window)
        return when(has_next, lead(self.value).over(row_window)).otherwise(carry_over)


@dataclass(frozen=True)
class Last:
    """The value of the last row in a group. The value must not be null."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary).over(_whole(summary_window))

    def evaluate(self, carry_over: Column, row_window: WindowSpec) -> Column:
        return coalesce(carry_over, last(self.value).over(_whole(row_window)))


@dataclass(frozen=True)
class RunningCount:
    """The count of rows matching ``condition`` through the current row, or the row number if none is given."""

    condition: Column | None = None

    def summarize(self, sort_key: Column) -> Column:
        return self._count()

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def evaluate(self, carry_over: Column, row_window: WindowSpec) -> Column:
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return coalesce(carry_over, lit(0)) + self._count().over(running_window)

    def _count(self) -> Column:
        return count("*") if self.condition is None else count(when(self.condition, 1))


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending with nulls first within each group. Create with ``OrderedGroups.of``."""

    _keys: Sequence[str]
    _order: Sequence[Column | str]
    _small: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        dedupe: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ) -> Self:
        """Group a DataFrame read directly from storage by ``keys``.

        ``dedupe`` is an aggregation that leaves one row per group and sort key. For small groups it
        reuses the window's shuffle. For hot groups it runs before slicing, because rows with the
        same sort key can't be split across slices.
        """
        hot_groups = find_hot_groups(df, keys)
        small_df = dedupe(df.where(~hot_groups.contains_row()).repartition(*keys))
        if not hot_groups:
            return cls(keys, order, small_df, None)
        hot_df = df.where(hot_groups.contains_row())
        sort_key = _as_struct(order)
        # The slices are read several times, so materialize them to keep them stable across reads and retries.
        return cls(
            keys,
            order,
            small_df,
            materialize(
                _assign_slices(
                    dedupe(hot_df),
                    hot_groups,
                    sort_key,
                    _compute_slice_boundaries(hot_df, hot_groups, sort_key),
                )
            ),
        )

    def with_columns(self, **functions: SlicedFunction) -> Self:
        """Add one column per window function."""
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        small_df = self._small.withColumns(
            {name: f.evaluate(lit(None), window) for name, f in functions.items()}
        )
        return replace(
            self,
            _small=small_df,
            _sliced=None if self._sliced is None else self._over_slices(functions),
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Subsequent window functions see only the remaining rows."""
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _small=self._small.where(condition), _sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame, including the added columns."""
        return self._finish(lambda df: df.drop(_SLICE))

    def aggregate(self, within: Sequence[str], *agg_exprs: Column) -> DataFrame:
        """Aggregate by the group keys and the ``within`` columns. Small groups aren't shuffled again."""
        return self._finish(lambda df: df.groupBy(*self._keys, *within).agg(*agg_exprs))

    def _finish(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        result_df = transform(self._small)
        return (
            result_df
            if self._sliced is None
            else result_df.unionByName(transform(self._sliced))
        )

    def _over_slices(self, functions: Mapping[str, SlicedFunction]) -> DataFrame:
        sort_key = _as_struct(self._order)
        slice_keys = [_SLICE, *self._keys]
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_over = struct(
            *(
                f.carry(col(name), summary_window).alias(name)
                for name, f in functions.items()
            )
        )
        carry_over_df = (
            self._sliced.groupBy(*slice_keys)
            .agg(*(f.summarize(sort_key).alias(name) for name, f in functions.items()))
            .select(
                _as_struct(slice_keys).alias("_carried_to"),
                carry_over.alias("_carried"),
            )
        )
        row_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        return (
            self._sliced.join(
                broadcast(carry_over_df),
                _as_struct(slice_keys) == col("_carried_to"),
                "left",
            )
            .withColumns(
                {
                    name: f.evaluate(col("_carried")[name], row_window)
                    for name, f in functions.items()
                }
            )
            .drop("_carried_to", "_carried")
        )


def _as_struct(columns: Sequence[Column | str]) -> Column:
    """Pack the columns into a struct that has the same ordering and null-safe equality."""
    values = [col(column) if isinstance(column, str) else column for column in columns]
    return struct(*(value.alias(f"c{i}") for i, value in enumerate(values)))


def _compute_slice_boundaries(
    df: DataFrame, hot_groups: HotGroups, sort_key: Column
) -> DataFrame:
    """Sample each hot group and return the ascending sort keys that split the sample into even slices."""
    sampled_keys = col("sampled")
    num_slices = col("slices")
    step = size(sampled_keys) / num_slices
    boundaries = F.transform(
        sequence(lit(1), num_slices - 1), lambda i: sampled_keys[(i * step).cast("int")]
    )
    return (
        df.sample(_SAMPLES_PER_SLICE / hot_groups.piece_rows, seed=0)
        .groupBy(
            hot_groups.key_hash().alias("_key_hash"),
            hot_groups.piece_count().alias("slices"),
        )
        .agg(sort_array(collect_list(sort_key)).alias("sampled"))
        .select("_key_hash", boundaries.alias("_cuts"))
    )


def _assign_slices(
    df: DataFrame, hot_groups: HotGroups, sort_key: Column, boundaries_df: DataFrame
) -> DataFrame:
    """Add each row's slice index: the number of its group's boundaries at or below its sort key.

    The index is found by binary search. Using one projection per step allows code generation, which
    higher-order functions don't support.
    """
    sliced_df = df.join(
        broadcast(boundaries_df), hot_groups.key_hash() == col("_key_hash"), "left"
    )
    sliced_df = sliced_df.withColumns({"_place": sort_key, _SLICE: lit(0)})
    max_boundaries = max(hot_groups.pieces.values()) - 1
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(_SLICE) + 2**bit
        reaches_boundary = get("_cuts", candidate_slice - 1) <= col("_place")
        sliced_df = sliced_df.withColumn(
            _SLICE, when(reaches_boundary, candidate_slice).otherwise(col(_SLICE))
        )
    return sliced_df.select(*df.columns, _SLICE)

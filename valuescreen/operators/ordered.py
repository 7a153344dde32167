"""Running aggregates, ranks and exact medians over groups too large for one task.

A window partitioned by ticker sends every row of a heavily polled ticker to a single task. To
avoid that skew, rows are range-partitioned into slices of roughly equal size. The window runs
within each slice, and a group's partial aggregates from other slices are joined in as one row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from valuescreen.workspace import materialize

_SLICE_COLUMN = "_slice"

# Functions that merge two partial aggregates, either of which may be null.
_MERGE_FUNCTIONS = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.max``, ``F.min`` or ``F.sum`` of a value over a window frame (``span``) within a group."""

    span: str
    aggregate: Callable[[Column | str], Column]
    value: Column | str


def agg_preceding(agg_fn: Callable, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the rows preceding the current row; null if there are none."""
    return RunningAggregate("before", agg_fn, value)


def agg_following(agg_fn: Callable, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the rows following the current row; null if there are none."""
    return RunningAggregate("after", agg_fn, value)


def agg_over_group(agg_fn: Callable, value: Column | str) -> RunningAggregate:
    """Define an aggregate over all rows in the current row's group."""
    return RunningAggregate("overall", agg_fn, value)


def middle_value(value_col: str) -> Column:
    """Return the value on the middle one or two ``numbered`` rows, else null; its mean is the median."""
    return F.when(F.expr("2 * position - group_size BETWEEN 0 AND 2"), F.col(value_col))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order, range-partitioned into slices for running aggregates.

    Attributes:
        sliced: The rows, each tagged with its slice ID.
        keys: The grouping columns; empty for a single global group.
        order: The columns that order the rows within a group.
        spanning: A filter for the groups that span multiple slices, or None if there are none.
        tasks: The number of partitions to distribute the slices across, or None once repartitioned.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    spanning: Column | None
    tasks: int | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Range-partition a DataFrame in which ``keys`` and ``order_by`` uniquely identify a row.

        Range boundaries are sampled and would change on recomputation, so the slices are
        materialized once. This triggers a Spark job.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        spanning_filter = _build_spanning_groups_filter(sliced_df, keys)
        num_tasks = len(sliced_df.inputFiles())
        return cls(sliced_df, tuple(keys), tuple(order_by), spanning_filter, num_tasks)

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far, excluding the slice ID."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows; subsequent aggregates see only those that match."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **columns: RunningAggregate) -> Self:
        """Add a column for each running aggregate."""
        # Hash partitioning would occasionally put several slices of a hot group in the same task.
        partitioned_df = (
            self.sliced.repartitionById(self.tasks, _SLICE_COLUMN)
            if self.tasks
            else self.sliced
        )
        local_agg_df = partitioned_df.withColumns(
            {
                name: spec.aggregate(spec.value).over(
                    _build_window([*self.keys, _SLICE_COLUMN], self.order, spec.span)
                )
                for name, spec in columns.items()
            }
        )
        if self.spanning is None:
            return replace(self, sliced=local_agg_df, tasks=None)
        # Only a slice's first and last groups can span slices, so this is at most two rows per slice.
        cross_slice_df = F.broadcast(self._from_other_slices(columns))
        merged_cols = {
            name: _MERGE_FUNCTIONS[spec.aggregate](
                F.col(f"_carried.{name}"), F.col(name)
            )
            for name, spec in columns.items()
        }
        joined_df = local_agg_df.join(
            cross_slice_df,
            F.struct(*self.keys, _SLICE_COLUMN) == F.col("_part"),
            "left",
        )
        merged_df = joined_df.withColumns(merged_cols).drop("_part", "_carried")
        return replace(self, sliced=merged_df, tasks=None)

    def numbered(self) -> Self:
        """Add ``position``, the 1-based row number within the group, and ``group_size``."""
        one = F.lit(1)
        with_counts = self.with_running(
            position=agg_preceding(F.sum, one), group_size=agg_over_group(F.sum, one)
        )
        position = F.coalesce("position", F.lit(0)) + 1
        return replace(self, sliced=with_counts.sliced.withColumn("position", position))

    def with_median(self, output_col: str, **extra_aggs: RunningAggregate) -> Self:
        """Add each group's exact median of the first order column. Requires ``numbered`` rows.

        ``extra_aggs`` are additional running aggregates to compute in the same pass.
        """
        with_sums = self.with_running(
            **{output_col: agg_over_group(F.sum, middle_value(self.order[0]))},
            **extra_aggs,
        )
        median = F.col(output_col) / (2 - F.col("group_size") % 2)
        return replace(self, sliced=with_sums.sliced.withColumn(output_col, median))

    def with_group_values(self, values_df: DataFrame) -> Self:
        """Inner-join a DataFrame with one row per group, adding the slice ID to the key to avoid skew."""
        slice_values_df = (
            self.sliced.select(*self.keys, _SLICE_COLUMN)
            .distinct()
            .join(values_df, list(self.keys))
        )
        return replace(
            self, sliced=self.sliced.join(slice_values_df, [*self.keys, _SLICE_COLUMN])
        )

    def _from_other_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return, for each slice of a multi-slice group, the partial aggregates of its other slices."""
        grouped = self.sliced.where(self.spanning).groupBy(*self.keys, _SLICE_COLUMN)
        partial_agg_df = grouped.agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )

        def agg_other_slices(name: str, spec: RunningAggregate) -> Column:
            def agg_over_span(span: str) -> Column:
                return spec.aggregate(name).over(
                    _build_window(self.keys, [_SLICE_COLUMN], span)
                )

            if spec.span == "overall":
                return _MERGE_FUNCTIONS[spec.aggregate](
                    agg_over_span("before"), agg_over_span("after")
                )
            return agg_over_span(spec.span)

        cross_slice_cols = (
            agg_other_slices(name, spec).alias(name) for name, spec in columns.items()
        )
        return (
            partial_agg_df.select(
                F.struct(*self.keys, _SLICE_COLUMN).alias("_part"),
                F.struct(*cross_slice_cols).alias("_carried"),
                F.count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
            )
            .where("_slices > 1")
            .drop("_slices")
        )


def _build_spanning_groups_filter(
    sliced_df: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Build a scan filter that passes every group spanning multiple slices; None if there are none."""
    leading_key = F.col(keys[0]) if keys else F.lit(True)
    key_spans_df = sliced_df.groupBy(leading_key).agg(
        (F.min(_SLICE_COLUMN) < F.max(_SLICE_COLUMN)).alias("spans")
    )
    # Safe to collect: at most one key straddles each slice boundary.
    spanning_keys = [key for key, _ in key_spans_df.where("spans").collect()]
    return (
        leading_key.isin(spanning_keys) | leading_key.isNull()
        if spanning_keys
        else None
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], span: str
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if span == "overall":
        return window
    # Reverse the sort for "after", because an unbounded following frame takes quadratic time.
    direction = F.asc if span == "before" else F.desc
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )

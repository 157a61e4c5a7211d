"""Skew-tolerant running aggregates over ordered groups of any size.

A SQL window processes each group in a single task, which fails when one player accounts for a third of the rows.
Here only normal-sized groups use such a window. Large ones are range-partitioned by group key *and* sort order into
evenly sized slices, so that they span many tasks. Each slice is scanned independently, then combined with the
carry-in from the group's earlier slices, held in a table of at most one row per slice: a parallel prefix scan. ::

    prepare_ordered_scan(sides, ["utag"], ["ts", "rec_id"]).scan(nth=running_row_number(), last_deck=previous_value("deck_id")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ladderlens.functions.columns import ColumnOrName, as_column
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage

_SLICE_COL = "_slice"
_STEP_COL = "_step"
_GLOBAL_KEY_COL = "_whole_table"
_BUCKETS_PER_TASK = 16
_MIN_ROWS_TO_SLICE = 100


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by the four parts of a prefix scan.

    Attributes:
        local: Computes the value within one slice, given that slice's ordered window.
        summary: The partial aggregate that a slice passes to later slices.
        fold: The aggregate that merges the summaries of earlier slices.
        combine: Computes the final value from the carry-in (null in a group's first slice) and the local value.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    fold: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum of a non-null value within the group, including the current row."""
    return RunningAggregate(
        local=lambda window: F.sum(value).over(_frame_up_to(window, Window.currentRow)),
        summary=F.sum(value),
        fold=F.sum,
        combine=lambda carry, local: coalesce(carry, lit(0)) + local,
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum non-null value among the group's preceding rows, excluding the current row."""
    return RunningAggregate(
        local=lambda window: F.max(value).over(_frame_up_to(window, -1)),
        summary=F.max(value),
        fold=F.max,
        combine=greatest,
    )


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value in the group, up to and including the current row."""
    return RunningAggregate(
        local=lambda window: _last_non_null(value).over(
            _frame_up_to(window, Window.currentRow)
        ),
        summary=max_by(value, when(as_column(value).isNotNull(), col(_STEP_COL))),
        fold=_last_non_null,
        combine=lambda carry, local: coalesce(local, carry),
    )


def previous_value(value: ColumnOrName) -> RunningAggregate:
    """Return the previous row's value, like ``lag``, or null for a group's first row."""
    wrapped = struct(as_column(value).alias("value"))
    return RunningAggregate(
        local=lambda window: lag(wrapped).over(window),
        summary=max_by(wrapped, _STEP_COL),
        fold=_last_non_null,
        combine=lambda carry, local: coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class SlicedGroups:
    """Large groups, range-partitioned into slices. ``is_placed`` is true once the data is repartitioned by slice ID."""

    sliced: DataFrame
    keys: Sequence[str]
    is_placed: bool = False

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added by `scan`."""
        return self.sliced.drop(_SLICE_COL, _STEP_COL, _GLOBAL_KEY_COL)

    def scan(self, **values: RunningAggregate) -> SlicedGroups:
        """Add a column for each running aggregate. Later scans can reference these columns."""
        spark = self.sliced.sparkSession
        slice_window = Window.partitionBy(_SLICE_COL, *self.keys).orderBy(_STEP_COL)
        # Hash partitioning would occasionally assign several full slices of a hot group to one task.
        partitioned = (
            self.sliced
            if self.is_placed
            else self.sliced.repartitionById(get_parallelism(spark), _SLICE_COL)
        )
        local_scan = partitioned.withColumns(
            {name: agg.local(slice_window) for name, agg in values.items()}
        )
        join_condition = " AND ".join(
            f"{name} <=> _carried.{name}" for name in (_SLICE_COL, *self.keys)
        )
        # Only a slice's first group can continue from an earlier slice, which bounds the broadcast size.
        joined = local_scan.join(
            broadcast(self._carried(values)), expr(join_condition), "left"
        )
        combined = {
            name: agg.combine(col(f"_carried.{name}"), col(name))
            for name, agg in values.items()
        }
        return SlicedGroups(
            joined.withColumns(combined).drop("_carried"), self.keys, is_placed=True
        )

    def _carried(self, values: dict[str, RunningAggregate]) -> DataFrame:
        """Return the carry-in for each slice that continues a group: the merged summaries of its earlier slices."""
        summaries = self.sliced.groupBy(_SLICE_COL, *self.keys).agg(
            *(agg.summary.alias(name) for name, agg in values.items())
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carry_cols = [
            agg.fold(name).over(_frame_up_to(group_window, -1)).alias(name)
            for name, agg in values.items()
        ]
        return (
            summaries.select(
                _SLICE_COL,
                *self.keys,
                *carry_cols,
                row_number().over(group_window).alias("_piece"),
            )
            .filter("_piece > 1")
            .select(struct(_SLICE_COL, *self.keys, *values).alias("_carried"))
        )


@dataclass(frozen=True)
class MixedGroups:
    """Rows split into ``ordinary`` groups, which use a plain window, and sliced ``large`` groups, if any."""

    ordinary: DataFrame
    large: SlicedGroups | None
    window: WindowSpec

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added by `scan`."""
        return (
            self.ordinary.unionByName(self.large.rows) if self.large else self.ordinary
        )

    def scan(self, **values: RunningAggregate) -> MixedGroups:
        """Add a column for each running aggregate. Later scans can reference these columns."""
        window_cols = {
            name: agg.combine(lit(None), agg.local(self.window))
            for name, agg in values.items()
        }
        return MixedGroups(
            self.ordinary.withColumns(window_cols),
            self.large and self.large.scan(**values),
            self.window,
        )


def prepare_ordered_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> MixedGroups | SlicedGroups:
    """Prepare ``df`` for an ordered scan. It is staged, so select only the required columns first.

    With empty ``keys``, the whole table is one group. ``order_by`` should leave few ties, since tied rows cannot
    be split across slices.
    """
    if not keys:
        return _slice_groups(
            df.withColumn(_GLOBAL_KEY_COL, lit(True)), [_GLOBAL_KEY_COL], order_by
        )
    df, num_tasks, window = (
        stage(df),
        get_parallelism(df.sparkSession),
        Window.partitionBy(*keys).orderBy(*order_by),
    )
    # Counting rows in a fixed number of hash buckets detects the large groups without shuffling the keys.
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * num_tasks))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(
        sum(bucket_counts.values()) / (2 * num_tasks), _MIN_ROWS_TO_SLICE
    )
    if not (
        skewed_buckets := [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    ):
        return MixedGroups(df, None, window)
    is_large = bucket.isin(skewed_buckets)
    return MixedGroups(
        df.filter(~is_large), _slice_groups(df.filter(is_large), keys, order_by), window
    )


def _slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> SlicedGroups:
    sliced = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE_COL: spark_partition_id(), _STEP_COL: monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled, so stage the result to keep them stable across later reads and retries.
    return SlicedGroups(stage(sliced), tuple(keys))


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _last_non_null(value: ColumnOrName) -> Column:
    return last(value, ignorenulls=True)

"""Row numbers, running sums and lag/lead values over groups of any size.

A standard window sends an entire group to one task. This module splits each group into slices:
contiguous ranges in sort order. Slices are processed independently, and only one summary row per
slice is needed to carry values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.plans.joins import broadcast_if_small, join_lookup
from tallyhouse.plans.lineage import checkpoint

# Sliced rows have a slice ID and an integer position that increases in sort order.
SLICE_COL = "_slice"
POSITION_COL = "_place"
# `monotonically_increasing_id` gives each partition an ID range of this size.
PARTITION_SPAN = 1 << 33
SLICE_SPAN = 1 << 14
# Groups with more rows than this are split across tasks.
GROUP_ROWS = 10_000


def slice_by_number(
    rows: DataFrame, order_col: str, span: int = SLICE_SPAN
) -> DataFrame:
    """Slice rows into ranges of `span` values of an integer column that is unique per group."""
    return rows.withColumns(
        {SLICE_COL: floor_div(col(order_col), span), POSITION_COL: col(order_col)}
    )


def slice_by_sorting(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows and use each range partition as a slice, which balances even a single group.

    Each sort resamples the partition boundaries, so the result is checkpointed to keep the slices
    stable for all downstream uses.
    """
    slice_cols = {
        SLICE_COL: spark_partition_id(),
        POSITION_COL: monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(slice_cols))


def with_position(
    rows: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Sort `rows` and add consecutive row numbers from 1. Only partition sizes are collected."""
    sliced = slice_by_sorting(rows, *order)
    preceding_ids = range(sliced.rdd.getNumPartitions() - 1)
    sizes = dict(sliced.groupBy(SLICE_COL).count().collect()) if preceding_ids else {}
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in preceding_ids), initial=1
    )
    position = f"array({', '.join(map(str, offsets))})[{SLICE_COL}] + {POSITION_COL} % {PARTITION_SPAN}"
    return sliced.withColumn(name, expr(position)).drop(SLICE_COL, POSITION_COL)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    summed: bool
    ahead: bool

    def over(self, value: Column, window: WindowSpec, *order: Column | str) -> Column:
        """Apply this aggregate to `value` over a single window."""
        ordered = window.orderBy(*map(desc if self.ahead else asc, order))
        frame = ordered.rowsBetween(Window.unboundedPreceding, -1)
        return (F.sum(value) if self.summed else last(value, ignorenulls=True)).over(
            frame
        )

    def summary(self) -> Column:
        """Return the per-slice partial aggregate that is carried over to other slices."""
        if self.summed:
            return F.sum(self.value)
        boundary_agg = min_by if self.ahead else max_by
        return boundary_agg(self.value, when(self.value.isNotNull(), col(POSITION_COL)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates of adjacent row ranges, given nearest first."""
        return sum(map(zeroifnull, partials)) if self.summed else coalesce(*partials)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, summed=True, ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, summed=True, ahead=True)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null `value` before the current row."""
    return RunningAggregate(value, summed=False, ahead=False)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null `value` after the current row."""
    return RunningAggregate(value, summed=False, ahead=True)


def with_running(
    sliced: DataFrame, keys: Sequence[str] = (), **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates to sliced rows, grouped by `keys`, which must be non-null."""
    slice_keys = [*keys, SLICE_COL]
    slice_window = Window.partitionBy(*slice_keys)
    # Without keys, all summaries go to one partition. That is safe with one row per slice, and
    # partitioning by a constant expression avoids Spark's unpartitioned window warning.
    group_window = Window.partitionBy(*keys or [col(SLICE_COL) % 1])

    local_cols = {}
    summaries = []
    carry_cols = {}
    combined_cols = {}
    for name, measure in measures.items():
        carry_name = f"_carried_{name}"
        local_cols[name] = measure.over(measure.value, slice_window, POSITION_COL)
        summaries.append(measure.summary().alias(carry_name))
        carry_cols[carry_name] = measure.over(col(carry_name), group_window, SLICE_COL)
        combined_cols[name] = measure.combine(col(name), col(carry_name))

    carryovers = (
        sliced.groupBy(*slice_keys)
        .agg(*summaries)
        .withColumns(carry_cols)
        .filter(reduce(or_, (col(carry_name).isNotNull() for carry_name in carry_cols)))
    )
    joined = sliced.withColumns(local_cols).join(carryovers, slice_keys, "left")
    return joined.withColumns(combined_cols).drop(*carry_cols)


AddRunningAggregates = Callable[..., DataFrame]


def scan_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    scan: Callable[[DataFrame, AddRunningAggregates], DataFrame],
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Apply `scan(rows, running)` to the distinct rows of each non-null `key`, sorted by `order`.

    `running(rows, **measures)` adds running aggregates to these rows or a subset of them. Group
    sizes are computed first. Small groups use one shuffle and standard windows; only groups with
    more than `group_rows` rows incur the cost of sorting into slices.
    """
    window = Window.partitionBy(key)

    def with_window_aggregates(
        df: DataFrame, **measures: RunningAggregate
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.combine(agg.over(agg.value, window, *order))
                for name, agg in measures.items()
            }
        )

    def scan_small_groups(df: DataFrame) -> DataFrame:
        return scan(df.repartition(key).distinct(), with_window_aggregates)

    hot_keys = checkpoint(rows.groupBy(key).count().filter(col("count") > group_rows))
    if hot_keys.isEmpty():
        return scan_small_groups(rows)
    hot_keys = broadcast_if_small(hot_keys)
    # Use the other columns as tie-breakers so rows with equal sort keys can also be distributed.
    hot_rows = join_lookup(rows, hot_keys, [key], "left_semi").distinct()
    sliced = slice_by_sorting(hot_rows, key, *order, *rows.columns)
    hot_result = scan(sliced, partial(with_running, keys=[key])).drop(
        SLICE_COL, POSITION_COL
    )
    return scan_small_groups(
        join_lookup(rows, hot_keys, [key], "left_anti")
    ).unionByName(hot_result)

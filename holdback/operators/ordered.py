"""Window functions over groups that may be too large for one task.

A standard window sends each group to a single task. This module counts the rows per group first,
and uses a standard window for groups of normal size. Hot groups are range-partitioned into
consecutive slices. The window is evaluated on each slice independently, and one summary row per
slice propagates the result to the group's other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from holdback.operators.sizing import reads_little, get_max_rows_per_task
from holdback.storage.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its partial results across a group's slices.

    ``within`` evaluates the function over a window of rows. ``summary`` aggregates one slice, given
    each row's sort key. ``across`` computes the carry-over from the other slices, using a window
    over the summaries. ``combine`` merges that carry-over into the slice's local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value over the group's rows up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add,
    )


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Count the rows matching ``condition`` through the current row; by default, the row number."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value over the entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add,
    )


def last_preceding_value(column: str) -> WindowMeasure:
    """Take the column's last non-null value among the group's preceding rows."""
    return WindowMeasure(
        within=lambda window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: max_by(column, when(isnotnull(column), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def preceding_max(column: str) -> WindowMeasure:
    """Take the column's maximum over the group's preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(column).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(column),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def next_value(column: str) -> WindowMeasure:
    """Take the column's value from the next row. It may be null only in a group's first row."""
    return WindowMeasure(
        within=lambda window: lead(column).over(window),
        summary=lambda sort_key: min_by(column, sort_key),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each measure, partitioning by ``keys`` and sorting ascending by ``order``.

    ``order`` must be unique within each group. With no keys, the whole table is one group.
    """
    if not keys:
        return with_sliced_window_measures(df, keys, order, **measures)
    if reads_little(df):
        return _apply_window(df, keys, order, measures)

    # A group whose hash collides with a hot group's is also sliced, which is harmless.
    hashed_df = materialize(df).withColumn("_group", xxhash64(*keys))
    group_sizes = hashed_df.groupBy("_group").count()
    hot_groups = materialize(
        group_sizes.where(col("count") > get_max_rows_per_task(df.sparkSession))
    )
    if hot_groups.isEmpty():
        return _apply_window(hashed_df.drop("_group"), keys, order, measures)
    hot_df, regular_df = (
        hashed_df.join(hot_groups, "_group", how).drop("_group")
        for how in ("semi", "anti")
    )
    sliced_df = with_sliced_window_measures(hot_df, keys, order, **measures)
    return _apply_window(regular_df, keys, order, measures).union(sliced_df)


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def with_sliced_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Like :func:`with_window_measures`, but slice every group. Use for a few large groups."""
    # Range boundaries come from a sample, so materialize the slices before anything reads them.
    partitioned_df = df.repartitionByRange(*keys, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_key = struct("_slice", *keys).alias("_piece")

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = (
        m.across(col(name), slice_window).alias(name) for name, m in measures.items()
    )
    carry_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(*(m.summary(struct(*order)).alias(name) for name, m in measures.items()))
        .select(
            slice_key,
            struct(*carry_columns).alias("_carry"),
            count("*").over(_unbounded_frame(slice_window)).alias("_pieces"),
        )
        .where("_pieces > 1")
    )

    local_df = _apply_window(sliced_df, ["_slice", *keys], order, measures)
    combined_columns = {
        name: m.combine(col(name), col("_carry")[name]).cast(
            local_df.schema[name].dataType
        )
        for name, m in measures.items()
    }
    # Only a slice's first and last groups can span other slices, so the broadcast holds at most
    # two rows per shuffle partition.
    return (
        local_df.select("*", slice_key)
        .join(broadcast(carry_df), "_piece", "left")
        .withColumns(combined_columns)
        .select(*df.columns, *measures)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own)

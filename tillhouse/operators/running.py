"""Skew-safe row numbers, running totals and previous values.

A plain window sends all rows of a group to one task, so it is only used for groups that were counted and
found to be small. Hot groups and ungrouped tables are range-partitioned on the sort order into slices of
about equal size. Windows run within each slice and are combined with a carry: the aggregate of all earlier slices.

`order_cols` names columns that sort ascending with nulls first and uniquely identify a row within its group.
`per` names the grouping columns, which must not be null. If given, `sized_by` replaces `df` for hot key
detection: a table that is cheaper to scan and has about as many rows per group, or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.skew import find_hot_keys
from tillhouse.workspace import materialize

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"
_GLOBAL_GROUP_COL = "_whole_table"


@dataclass(frozen=True)
class _RunningAggregate:
    """Functions to aggregate a window frame ending at `last_row`, aggregate a whole slice, and merge in a carry."""

    last_row: int
    over_window: Callable[[str], Column]
    over_slice: Callable[[str, Sequence[str]], Column]
    onto_carry: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    last_row=Window.currentRow,
    over_window=F.sum,
    over_slice=lambda name, order_cols: F.sum(name),
    onto_carry=lambda value, carry: zero_if_null(value) + zero_if_null(carry),
)
_PREVIOUS = _RunningAggregate(
    last_row=-1,
    over_window=lambda name: last(name, ignorenulls=True),
    over_slice=lambda name, order_cols: max_by(
        name, when(col(name).isNotNull(), struct(*order_cols))
    ),
    onto_carry=coalesce,
)


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    per: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of `totals` with its cumulative sum within the group, including the current row."""
    return _compute_running_aggregates(_SUM, df, order_cols, totals, per, sized_by)


def partitioned_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    per: Sequence[str],
) -> DataFrame:
    """Like `with_running_totals`, but range-partition without hot key detection, for groups that may all be large."""
    return _aggregate_by_range_partition(_SUM, df, order_cols, totals, per)


def add_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number as `output_col`, either globally or within groups that are all large."""
    return _aggregate_by_range_partition(
        _SUM, df, order_cols, {output_col: lit(1)}, per
    )


def with_previous_values(
    df: DataFrame,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    per: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of `values` with its last non-null value among the group's preceding rows."""
    return _compute_running_aggregates(_PREVIOUS, df, order_cols, values, per, sized_by)


def _compute_running_aggregates(
    agg: _RunningAggregate,
    df: DataFrame,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    per: Sequence[str],
    sized_by: DataFrame | None,
) -> DataFrame:
    if not per:
        return _aggregate_by_range_partition(agg, df, order_cols, values, per)

    def apply_window(non_hot_df: DataFrame) -> DataFrame:
        return non_hot_df.withColumns(dict(values)).withColumns(
            _build_window_columns(agg, values, per, order_cols)
        )

    hot_keys = find_hot_keys(df if sized_by is None else sized_by, per)
    if hot_keys is None:
        return apply_window(df)
    non_hot_df, hot_df = hot_keys.partition(df)
    return apply_window(non_hot_df).unionByName(
        _aggregate_by_range_partition(agg, hot_df, order_cols, values, per)
    )


def _build_window_columns(
    agg: _RunningAggregate,
    names: Iterable[str],
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Column | None = None,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, agg.last_row)
    )
    return {
        name: agg.onto_carry(
            agg.over_window(name).over(window),
            lit(None) if carry is None else carry[name],
        )
        for name in names
    }


def _aggregate_by_range_partition(
    agg: _RunningAggregate,
    df: DataFrame,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    per: Sequence[str],
) -> DataFrame:
    group_cols = list(per) or [_GLOBAL_GROUP_COL]
    partitioned = df.withColumns(dict(values)).repartitionByRange(*per, *order_cols)
    # Range boundaries are sampled, so materialize the result: every consumer and retry must see the same slices.
    sliced = materialize(
        partitioned.withColumns(
            {_SLICE_COL: spark_partition_id(), _GLOBAL_GROUP_COL: lit(True)}
        )
    )

    slice_aggs = sliced.groupBy(*group_cols, _SLICE_COL).agg(
        *(agg.over_slice(name, order_cols).alias(name) for name in values)
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = slice_aggs.select(
        *group_cols,
        _SLICE_COL,
        struct(
            *(
                agg.over_window(name).over(preceding_slices).alias(name)
                for name in values
            )
        ).alias(_CARRY_COL),
        (count("*").over(preceding_slices) > 0).alias("_continues"),
    )
    # Each slice is one file and gets its own task. Hash partitioning would assign several slices to some tasks.
    n_tasks = max(
        len(sliced.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = sliced.repartitionById(n_tasks, _SLICE_COL)
    # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per slice.
    with_carry = repartitioned.join(
        broadcast(carries.filter("_continues")), [*group_cols, _SLICE_COL], "left"
    )
    result_cols = _build_window_columns(
        agg, values, [*group_cols, _SLICE_COL], order_cols, col(_CARRY_COL)
    )
    return with_carry.withColumns(result_cols).select(*df.columns, *values)

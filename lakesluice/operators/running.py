"""Skew-resistant running aggregates over ordered groups of any size.

A standard window sorts an entire group in one task. This module range-partitions the rows into
slices of roughly equal size, applies a window within each slice, and merges in the aggregates of
the preceding slices. This keeps hot keys and skewed sort values from overloading a task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakesluice.functions.columns import all_of
from lakesluice.storage import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``aggregate`` of ``value`` within a group, in reverse order if ``onward``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    onward: bool = False


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0))
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(col_name: str, *, onward: bool = False) -> RunningAggregate:
    return RunningAggregate(F.col(col_name), F.max, F.greatest, onward)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    work_path: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per running aggregate, grouped by ``group_cols`` and ordered by ``order_cols``.

    ``order_cols`` should be unique within a group, since tied rows cannot be split across slices.
    The sliced rows are materialized at ``work_path`` so that both sides of the join see the same
    range boundaries, even after an executor is lost. The result is backed by that path.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, work_path)
    slice_keys = [*group_cols, _SLICE_COLUMN]

    def build_window(
        partition_by: Sequence[str],
        order_by: Sequence[str],
        agg: RunningAggregate,
        end: int,
    ) -> WindowSpec:
        sort_exprs = [F.desc(name) if agg.onward else F.asc(name) for name in order_by]
        window_spec = Window.partitionBy(*partition_by).orderBy(*sort_exprs)
        return window_spec.rowsBetween(Window.unboundedPreceding, end)

    local_exprs = {}
    slice_agg_exprs = []
    carry_exprs = {}
    for name, agg in aggregates.items():
        local_exprs[name] = agg.aggregate(agg.value).over(
            build_window(slice_keys, order_cols, agg, 0)
        )
        slice_agg_exprs.append(agg.aggregate(agg.value).alias(name))
        carry_exprs[name] = agg.aggregate(F.col(name)).over(
            build_window(group_cols, [_SLICE_COLUMN], agg, -1)
        )

    local_df = sliced_df.withColumns(local_exprs).alias("own")
    carry_df = (
        sliced_df.groupBy(*slice_keys).agg(*slice_agg_exprs).withColumns(carry_exprs)
    )
    # Safe to broadcast: only groups that span a slice boundary have carry-over values, so there
    # are at most two rows per shuffle partition, regardless of the number of rows or groups.
    carry_df = F.broadcast(carry_df.dropna(how="all", subset=list(aggregates))).alias(
        "carried"
    )

    join_condition = all_of(
        F.col(f"own.{key}").eqNullSafe(F.col(f"carried.{key}")) for key in slice_keys
    )
    merged_cols = (
        agg.merge(F.col(f"own.{name}"), F.col(f"carried.{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    input_cols = (f"own.{name}" for name in df.columns)
    return local_df.join(carry_df, join_condition, "left").select(
        *input_cols, *merged_cols
    )

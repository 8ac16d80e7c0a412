"""Row numbers, running totals and exact percentiles over groups of any size.

A window sorts a whole group in one task, or the whole table if it is unpartitioned. Here the rows are
split into range partitions of similar size instead. The window runs within each partition, and its result is
combined with the same group's aggregates from the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join_condition
from tallyhouse.session import coalesces_partitions
from tallyhouse.sources.scratch import materialize

Position = Callable[[Column], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a row's whole group, or over the preceding rows in that group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def frame(self, window: WindowSpec, order_by: Sequence[Column | str]) -> WindowSpec:
        if self.whole_group:
            return window
        return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the preceding rows in the group; the first row gets 0."""
    return RunningAggregate(value, F.sum, _add)


def rows_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows in the group. For the sort column, this equals `lag`."""
    return RunningAggregate(value, F.max, F.greatest)


def group_sum(value: Column | str) -> RunningAggregate:
    """Sum `value` over all rows in the group."""
    return RunningAggregate(value, F.sum, _add, whole_group=True)


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates. `order_by` must be unique within each group."""
    ranged_df = df.repartitionByRange(*group_by, *order_by)
    # Range bounds are sampled, so materialize once to keep partition assignments stable.
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    partition_cols = [*group_by, "_slice"]
    local_window = Window.partitionBy(*partition_cols)
    local_aggs = {
        name: agg.aggregate(agg.value).over(agg.frame(local_window, order_by))
        for name, agg in columns.items()
    }
    windowed_df = partitioned_df.withColumns(local_aggs)
    if coalesces_partitions(df.sparkSession) and len(partitioned_df.inputFiles()) <= 1:
        final_aggs = [
            agg.combine(F.col(name), F.lit(None)).alias(name)
            for name, agg in columns.items()
        ]
        return windowed_df.select(*df.columns, *final_aggs)
    offsets_df = F.broadcast(
        _cross_partition_aggregates(partitioned_df, group_by, columns)
    ).alias("carried")
    combined_aggs = [
        agg.combine(F.col(f"own.{name}"), F.col(f"carried.{name}")).alias(name)
        for name, agg in columns.items()
    ]
    return (
        windowed_df.alias("own")
        .join(
            offsets_df,
            null_safe_join_condition("own", "carried", partition_cols),
            "left",
        )
        .select(*[f"own.{column}" for column in df.columns], *combined_aggs)
    )


def _cross_partition_aggregates(
    df: DataFrame, group_by: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each partition of a group that spans several, compute the contribution of the other partitions.

    Only one group can cross each range boundary, so there are at most two rows per partition.
    """
    partials_df = df.groupBy(*group_by, "_slice").agg(
        *[agg.aggregate(agg.value).alias(f"_{name}") for name, agg in columns.items()]
    )
    group_window = Window.partitionBy(*group_by)
    offsets = []
    for name, agg in columns.items():
        frame_agg = agg.aggregate(f"_{name}").over(agg.frame(group_window, ["_slice"]))
        local_agg = F.coalesce(f"_{name}", F.lit(0))
        offsets.append(
            (frame_agg - local_agg if agg.whole_group else frame_agg).alias(name)
        )
    partition_count = F.count("*").over(group_window).alias("_spans")
    return partials_df.select(*group_by, "_slice", partition_count, *offsets).filter(
        "_spans > 1"
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole table."""
    return with_running_aggregates(
        df, group_by, order_by, **{output_col: rows_before()}
    ).withColumn(output_col, F.col(output_col) + 1)


def percentile_position(percent: int) -> Position:
    """Return a function computing the nearest rank, ceiling(percent * n / 100), in exact integer arithmetic."""
    return lambda count: F.call_function("div", count * percent + 99, F.lit(100))


def order_statistics(
    df: DataFrame, group_by: Sequence[str], value: str, **positions: Position
) -> DataFrame:
    """Return each group's `size`, `mean`, and exact values at the named positions in ascending order.

    A position is a 1-based rank computed from the group's size. Nulls are ignored. Values are
    pre-aggregated into counts, so only distinct values are sorted.
    """
    counts_df = (
        df.filter(F.isnotnull(value))
        .groupBy(*group_by, value)
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = with_running_aggregates(
        counts_df, group_by, [value], below=sum_before("copies"), n=group_sum("copies")
    )
    num_below = F.col("below")
    frequency = F.col("copies")
    order_stats = [
        F.max(
            F.when(
                position(F.col("n")).between(num_below + 1, num_below + frequency),
                F.col(value),
            )
        ).alias(name)
        for name, position in positions.items()
    ]
    mean = F.sum(F.col(value).cast("double") * frequency) / F.sum(frequency)
    return ranked_df.groupBy(*group_by).agg(
        F.sum(frequency).alias("size"), mean.alias("mean"), *order_stats
    )

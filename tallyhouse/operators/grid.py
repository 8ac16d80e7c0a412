"""Multiway join of a fact table to several large dimensions with a single balanced shuffle of the facts.

Partitions form a grid with one axis per dimension (Afrati and Ullman, EDBT 2010). Each fact row is hashed to
one cell by its join keys. A dimension row has a coordinate only on its own axis and is replicated along the others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    HASHED_BYTES_PER_TASK,
    prepare_dimension,
    estimate_size_bytes,
)
from tallyhouse.operators.partitioning import MAX_ROWS_PER_TASK

_HOT_KEY_SHARE = 0.01
_FACT_SAMPLE_SIZE = 10_000


@dataclass(frozen=True)
class _Axis:
    """A dimension with its join key, its row count (`rows`) and the fact table's hot key values (`hot`)."""

    key: str
    dimension: DataFrame
    rows: int
    hot: list

    def place(self, length: int) -> Column:
        """Return the key's coordinate, or null for hot and null keys, whose facts may go anywhere on the axis."""
        return F.when(
            F.isnotnull(self.key) & ~F.col(self.key).isin(self.hot),
            self.dealt(self.key, length),
        )

    def dealt(self, column: str, length: int) -> Column:
        return F.pmod(F.hash(F.lit(self.key), column), F.lit(length))


def star_join(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    split_by: str,
    clustered_by: str | None = None,
    replaced: Sequence[str] = (),
) -> DataFrame:
    """Left-join `fact_df` to each of `dimensions`, a mapping from join key to dimension table.

    Small dimensions are broadcast. The rest share one shuffle, unless their replicated rows would outnumber
    the fact rows. Each task holds a bounded partition of each dimension and streams the facts. Hot keys are
    salted by the `split_by` column. They are detected from a fixed-size sample, which affects only the
    partitioning, never the join result. If `clustered_by` is set, shuffled rows are sorted by that column
    within each partition, so that the attributes that depend on it compress well when written.

    The `replaced` keys are dropped from the result because their dimensions provide shorter surrogate keys.
    If such a dimension is broadcast, the key is replaced before the shuffle.
    """
    prepared_dims = {
        key: prepare_dimension(dim_df.dropna(subset=key))
        for key, dim_df in dimensions.items()
    }
    large_dims = {
        key: dim_df
        for key, (dim_df, join_hint) in prepared_dims.items()
        if join_hint != "broadcast"
    }
    pre_shuffle_keys = [key for key in replaced if key not in large_dims]
    joined_df = fact_df
    for key in pre_shuffle_keys:
        joined_df = joined_df.join(
            F.broadcast(prepared_dims[key][0]), key, "left"
        ).drop(key)
    if large_dims:
        fact_count = fact_df.count()
        num_sort_tasks = (
            math.ceil(fact_count / MAX_ROWS_PER_TASK) if clustered_by else 0
        )
        num_tasks = max(
            2 * fact_df.sparkSession.sparkContext.defaultParallelism, num_sort_tasks
        )
        axes = _build_axes(fact_df, fact_count, large_dims)
        shape = _compute_grid_shape(axes, num_tasks)
        replicated_rows = sum(
            axis.rows * (math.prod(shape) // length - 1)
            for axis, length in zip(axes, shape)
        )
        for axis_group in (
            [axes] if replicated_rows <= fact_count else [[axis] for axis in axes]
        ):
            joined_df = _join_on_grid(
                joined_df,
                axis_group,
                _compute_grid_shape(axis_group, num_tasks),
                split_by,
            )
    for key, (dim_df, join_hint) in prepared_dims.items():
        if key not in (*large_dims, *pre_shuffle_keys):
            joined_df = joined_df.join(dim_df.hint(join_hint), key, "left")
    return (
        joined_df.sortWithinPartitions(clustered_by)
        if large_dims and clustered_by
        else joined_df
    ).drop(*replaced)


def _build_axes(
    fact_df: DataFrame, fact_count: int, dimensions: Mapping[str, DataFrame]
) -> list[_Axis]:
    sample = (
        fact_df.select(*dimensions)
        .sample(_FACT_SAMPLE_SIZE / max(fact_count, _FACT_SAMPLE_SIZE), seed=0)
        .collect()
    )

    def find_hot_values(key: str) -> list:
        counts = Counter(row[key] for row in sample if row[key] is not None)
        return [
            value
            for value, count in counts.items()
            if count > _HOT_KEY_SHARE * _FACT_SAMPLE_SIZE
        ]

    return [
        _Axis(key, dim_df, dim_df.count(), find_hot_values(key))
        for key, dim_df in dimensions.items()
    ]


def _compute_grid_shape(axes: Sequence[_Axis], min_cells: int) -> list[int]:
    """Size a grid of at least `min_cells` so each dimension partition fits a task. Equal sizes minimize replication."""
    shape = [
        math.ceil(
            max(
                1,
                axis.rows / MAX_ROWS_PER_TASK,
                estimate_size_bytes(axis.dimension) / HASHED_BYTES_PER_TASK,
            )
        )
        for axis in axes
    ]
    while math.prod(shape) < min_cells:
        shape[max(range(len(axes)), key=lambda i: axes[i].rows / (shape[i] + 1))] += 1
    return shape


def _join_on_grid(
    fact_df: DataFrame, axes: Sequence[_Axis], shape: Sequence[int], split_by: str
) -> DataFrame:
    num_cells = math.prod(shape)
    layout = [(axis, shape[i], math.prod(shape[:i])) for i, axis in enumerate(axes)]
    cell_id = sum(
        F.coalesce(axis.place(length), axis.dealt(split_by, length)) * stride
        for axis, length, stride in layout
    )
    fact_df = fact_df.withColumn("_cell", cell_id).repartitionById(num_cells, "_cell")
    for axis, length, stride in layout:
        coord = axis.place(length)
        coords = F.when(
            coord.isNull(), F.sequence(F.lit(0), F.lit(length - 1))
        ).otherwise(F.array(coord))
        replica_offsets = F.lit(
            [offset for offset in range(num_cells) if offset // stride % length == 0]
        )
        replicated_df = (
            axis.dimension.withColumn(
                axis.key, F.col(axis.key).try_cast(fact_df.schema[axis.key].dataType)
            )
            .withColumn("_place", F.explode(coords))
            .withColumn("_across", F.explode(replica_offsets))
            .select(
                *axis.dimension.columns,
                (F.col("_place") * stride + F.col("_across")).alias("_cell"),
            )
        )
        fact_df = fact_df.join(
            replicated_df.repartitionById(num_cells, "_cell").hint("shuffle_hash"),
            ["_cell", axis.key],
            "left",
        )
    return fact_df.drop("_cell")

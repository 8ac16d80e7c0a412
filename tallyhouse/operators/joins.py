"""Fact-to-dimension joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

JoinKey = str | Sequence[str]

# Maximum compressed bytes of a dimension that one task loads into its hash table, which cannot spill.
HASHED_BYTES_PER_TASK = 32 << 20
# Minimum bytes per row counted towards the broadcast threshold, regardless of compression.
_BROADCAST_BYTES_PER_ROW = 8


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Join `fact_df` to a dimension that has few rows per key; `how` is left, inner, semi or anti.

    The dimension is broadcast only if its size is within the session's broadcast threshold. Otherwise
    both sides are shuffled. Each task holds its dimension partition and streams the facts, so a hot key
    needs no extra memory. Adaptive query execution splits skewed partitions, but only if there is no
    aggregate between a shuffle and the join, which materializing the dimension ensures. Filters on
    `fact_df` are pushed down to its scan either way.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    dim_df, join_hint = prepare_dimension(dim_df.dropna(subset=key_cols))
    return fact_df.join(dim_df.hint(join_hint), key_cols, how)


def enrich(fact_df: DataFrame, *dimensions: tuple[DataFrame, JoinKey]) -> DataFrame:
    """Apply a left `lookup_join` for each (dimension, join key) pair."""
    for dim_df, key in dimensions:
        fact_df = lookup_join(fact_df, dim_df, key)
    return fact_df


def null_safe_join_condition(left: str, right: str, columns: Iterable[str]) -> Column:
    """Build a null-safe equality condition on `columns` between two aliased DataFrames."""
    return all_of(
        F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
        for column in columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`; for a stored table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def prepare_dimension(dim_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the dimension, materialized if needed to measure its size, and the join hint for that size."""
    spark = dim_df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if estimate_size_bytes(dim_df) > threshold and not _is_file_scan(dim_df):
        # The planner greatly overestimates joins and aggregates, so materialize to get the actual size.
        dim_df = materialize(dim_df)
    size_bytes = estimate_size_bytes(dim_df)
    if size_bytes <= threshold and not _exceeds_row_limit(
        dim_df, threshold // _BROADCAST_BYTES_PER_ROW
    ):
        return dim_df, "broadcast"
    return dim_df, (
        "shuffle_hash"
        if size_bytes <= HASHED_BYTES_PER_TASK * shuffle_partitions(spark)
        else "merge"
    )


def _exceeds_row_limit(dim_df: DataFrame, max_rows: int) -> bool:
    """Return whether a file scan exceeds `max_rows`. A key takes at least a byte, so small files skip the count.

    Sorted keys compress to two or three bytes on disk, but take about a hundred each in a hash table.
    """
    return (
        estimate_size_bytes(dim_df) > max_rows
        and _is_file_scan(dim_df)
        and dim_df.count() > max_rows
    )


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` only projects and filters a file scan, so materializing it would just copy data."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"

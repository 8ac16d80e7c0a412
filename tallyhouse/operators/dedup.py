"""Deduplication by key, either by ranking rows or by requiring duplicates to be identical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based row number in `position`.

    Spark also applies a `row_number` limit before the shuffle, so a hot key sends only `n` rows
    from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, key, order_by, 1).drop("position")


def latest_per_key(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Return the latest row for each non-null key, treating a null timestamp as the latest.

    Ties are broken by the remaining columns in ascending order, so the result is deterministic.
    """
    tiebreakers = [
        F.asc_nulls_last(column)
        for column in df.columns
        if column not in (key, timestamp_col)
    ]
    return first_per_key(
        df.filter(F.isnotnull(key)),
        [key],
        [F.desc_nulls_first(timestamp_col), *tiebreakers],
    )


def deduplicate_dropping_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, dropping keys whose rows differ. All rows with a null key are kept."""
    deduplicated_df = _summarize_duplicates(df, key).filter("agree").select("row.*")
    return deduplicated_df.unionByName(df.filter(F.isnull(key)))


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, which `deduplicate_dropping_conflicts` drops."""
    return _summarize_duplicates(df, key).filter("NOT agree").select(key)


def _summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    row = F.struct(*df.columns)
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min(row).alias("row"), (F.min(row) == F.max(row)).alias("agree"))
    )

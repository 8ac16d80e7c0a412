"""Validity intervals at day granularity with inclusive bounds; a null end date means open-ended.

Every window here runs over rows that were first reduced to one or two per key and day. The size of a
window partition is therefore bounded by the number of days, however many rows its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import enrich, union_by_name
from tallyhouse.sources.scratch import materialize

# Sentinel for a null end date: later than any real date, but adding a day does not overflow.
_OPEN_END_DAYS = 2**30


def close_intervals(
    versions_df: DataFrame, key: str, start_col: str, version_col: str
) -> DataFrame:
    """Add `start_date` and `end_date`, ending each version the day before the next one starts.

    Versions of a key are ordered by the timestamp `start_col`, then by the unique `version_col`; null keys
    form one group. The latest version and versions without a timestamp get a null `end_date`.
    """
    dated_df = versions_df.withColumn("start_date", F.col(start_col).cast("date"))
    last_per_day_df = (
        dated_df.filter(F.isnotnull(start_col))
        .groupBy(key, "start_date")
        .agg(F.max(F.struct(start_col, version_col))[version_col].alias(version_col))
    )
    next_day = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    successors_df = last_per_day_df.select(
        version_col, F.lit(True).alias("_is_last"), next_day.alias("_next_day")
    )
    next_start = F.when(F.col("_is_last"), F.col("_next_day")).otherwise(
        F.col("start_date")
    )
    # Force a sort-merge join: both sides have a row per version, but the planner would broadcast the narrow one.
    return dated_df.join(successors_df.hint("merge"), version_col, "left").select(
        *dated_df.columns, F.date_sub(next_start, 1).alias("end_date")
    )


def as_of_join(
    df: DataFrame, changes_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row of `df` to the latest change for its key on or before its date.

    Each side must have at most one row per `key` and `date_col`. Null keys and dates never match.
    """
    payload = [column for column in changes_df.columns if column not in (key, date_col)]
    timeline_df = union_by_name(
        [
            changes_df.dropna(subset=[key, date_col]).select(
                key, date_col, F.struct(*payload).alias("_change")
            ),
            df.withColumn("_asks", F.lit(True)),
        ]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "_change", F.last("_change", ignorenulls=True).over(window)
    )
    return filled_df.filter("_asks").select(*df.columns, "_change.*")


def count_overlaps(intervals_df: DataFrame, key: str) -> DataFrame:
    """Add `overlapping`, the number of other intervals with the same key that overlap each interval.

    It is derived from the intervals that start by its end minus those that end before its start, which avoids
    a pairwise self-join. Every interval needs a non-null key and a `start_date` no later than its `end_date`.
    """
    bounded_df = intervals_df.withColumn(
        "_last_day",
        F.coalesce("end_date", F.date_from_unix_date(F.lit(_OPEN_END_DAYS))),
    )
    boundary_events = F.array(
        F.struct(
            F.col("start_date").alias("day"),
            F.lit(1).alias("started"),
            F.lit(0).alias("ended"),
        ),
        F.struct(
            F.col("_last_day").alias("day"),
            F.lit(0).alias("started"),
            F.lit(0).alias("ended"),
        ),
        F.struct(
            F.date_add("_last_day", 1).alias("day"),
            F.lit(0).alias("started"),
            F.lit(1).alias("ended"),
        ),
    )
    events_df = bounded_df.select(key, F.inline(boundary_events))
    totals_df = materialize(
        accumulate_by_day(events_df, "day", ["started", "ended"], group_by=[key])
    )
    enriched_df = enrich(
        bounded_df,
        (
            totals_df.select(key, F.col("day").alias("_last_day"), "started"),
            [key, "_last_day"],
        ),
        (
            totals_df.select(key, F.col("day").alias("start_date"), "ended"),
            [key, "start_date"],
        ),
    )
    return enriched_df.select(
        *intervals_df.columns,
        (F.col("started") - F.col("ended") - 1).alias("overlapping"),
    )


def accumulate_by_day(
    events_df: DataFrame,
    date_col: str,
    cumulative: Sequence[str],
    daily: Sequence[str] = (),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and day, with running totals of `cumulative` and per-day sums of `daily`.

    With +1 where an interval starts and -1 after it ends, this counts the active intervals on each day
    at a cost that does not depend on their length.
    """
    daily_df = events_df.groupBy(*group_by, date_col).agg(
        *[F.sum(name).alias(name) for name in (*cumulative, *daily)]
    )
    window = (
        Window.partitionBy(*group_by)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_df.withColumns({name: F.sum(name).over(window) for name in cumulative})

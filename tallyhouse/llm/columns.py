"""Helpers for long chains of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a plain projection into the filters and lambdas that reference it, which can recompute
    an array once per element. Generator output is not inlined.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key for a string column. Nulls match each other and sort last."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit("null"))


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division. Unlike `floor(a / b)`, this stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, fanout: int = 256
) -> DataFrame:
    """Replicate each row `count` times with a zero-based index. Large counts are exploded in stages across tasks."""

    def explode_ranges(range_starts: DataFrame, step: int) -> DataFrame:
        range_end = F.least(F.col(index_col) + step * fanout, count) - 1
        return range_starts.withColumn(
            index_col, F.explode(F.sequence(index_col, range_end, F.lit(step)))
        )

    ranges = df.filter(count > 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), count - 1, F.lit(fanout * fanout)))
    )
    return explode_ranges(
        explode_ranges(
            ranges.repartition(shuffle_partitions(df.sparkSession), *ranges.columns),
            fanout,
        ),
        1,
    )

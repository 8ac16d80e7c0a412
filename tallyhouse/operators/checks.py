"""Declarative data-quality checks, and queries that return the violating rows and values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.literal import literal_dataframe


@dataclass(frozen=True)
class Check:
    """A data-quality check on one column. Create it with `not_null`, `unique` or `accepted_values`."""

    name: str
    column: str
    accepted: tuple[str, ...] = ()

    def is_suspect(self) -> Column:
        """Return a predicate matching the rows that may violate this check."""
        if self.name == "not_null":
            return F.isnull(self.column)
        if self.name == "unique":
            return F.isnotnull(self.column)
        return ~F.col(self.column).isin(*self.accepted)


def not_null(*columns: str) -> tuple[Check, ...]:
    """Create checks that count one failure per row with a null in the column."""
    return tuple(Check("not_null", column) for column in columns)


def unique(*columns: str) -> tuple[Check, ...]:
    """Create checks that count one failure per non-null value that occurs more than once."""
    return tuple(Check("unique", column) for column in columns)


def accepted_values(column: str, values: Iterable[str]) -> tuple[Check, ...]:
    """Create a check that counts one failure per distinct non-null value not in `values`."""
    return (Check("accepted_values", column, tuple(values)),)


def run_checks(suites: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Run each table's checks and return `model`, `column_name`, `check_name`, `failures` and `passed`.

    Each table is scanned once for all its checks, and only counts of candidate violations are shuffled.
    """
    check_metadata, candidate_dfs = [], []
    for model, (df, checks) in suites.items():
        checks_by_id = dict(enumerate(checks, start=len(check_metadata)))
        candidate_dfs.append(_candidate_violations(df, checks_by_id))
        check_metadata += [
            {
                "number": check_id,
                "model": model,
                "column_name": check.column,
                "check_name": check.name,
            }
            for check_id, check in checks_by_id.items()
        ]
    is_unique_check = F.col("number").isin(
        [row["number"] for row in check_metadata if row["check_name"] == "unique"]
    )
    value_failures = (
        F.when(F.isnull("value"), F.col("count"))
        .when(is_unique_check & (F.col("count") == 1), 0)
        .otherwise(1)
    )
    failures_df = (
        union_by_name(candidate_dfs)
        .groupBy("number", "value")
        .count()
        .select("number", value_failures.alias("failures"))
    )
    checks_df = literal_dataframe(
        failures_df.sparkSession,
        check_metadata,
        "number int, model string, column_name string, check_name string",
    )
    failures = F.coalesce("failures", F.lit(0))
    return (
        checks_df.join(
            failures_df.groupBy("number").agg(F.sum("failures").alias("failures")),
            "number",
            "left",
        )
        .withColumns({"failures": failures, "passed": failures == 0})
        .drop("number")
    )


def _candidate_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    conditions = {check_id: check.is_suspect() for check_id, check in checks.items()}
    violations = [
        F.when(
            conditions[check_id],
            F.struct(
                F.lit(check_id).alias("number"),
                F.col(check.column).cast("string").alias("value"),
            ),
        )
        for check_id, check in checks.items()
    ]
    candidates_df = df.filter(any_of(conditions.values()))
    return candidates_df.select(F.inline(F.array(*violations))).filter(
        F.isnotnull("number")
    )


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of `columns`."""
    return df.filter(any_of(map(F.isnull, columns)))


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the name of the null column in `column_name`."""
    incomplete_df = find_incomplete_rows(df, columns)
    null_columns = F.array(*[F.when(F.isnull(column), column) for column in columns])
    return incomplete_df.select(
        F.explode(null_columns).alias("column_name"), "*"
    ).filter(F.isnotnull("column_name"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their `occurrences`."""
    return _value_counts(df, column).filter("occurrences > 1")


def find_unaccepted_values(
    df: DataFrame,
    column: str,
    accepted: Iterable[str],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Return the raw non-null values of `column` not in `accepted` once normalized, with their `occurrences`."""
    return _value_counts(df.filter(~normalize(F.col(column)).isin(*accepted)), column)


def find_orphan_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null values of `column` that are missing from `parent_df`, with their `occurrences`.

    Both sides are unioned and aggregated together. Spark would push an anti join below the aggregation,
    shuffling and sorting every row of a hot key in a single task.
    """
    combined_df = union_by_name(
        [
            df.select(column, F.lit(1).alias("_use")),
            parent_df.select(F.col(parent_key).alias(column)),
        ]
    )
    aggs = F.count("_use").alias("occurrences"), F.bool_or(F.isnull("_use")).alias(
        "_known"
    )
    return (
        combined_df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(*aggs)
        .filter("NOT _known")
        .drop("_known")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )

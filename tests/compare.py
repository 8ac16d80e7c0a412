"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.raw import RAW_TABLES, table_path

TABLE_NAMES = [
    *[table.name for table in RAW_TABLES],
    "extract_lines",
    "processed_files",
]


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as Spark prints it, with the final operator first."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    return Counter(
        tuple("NaN" if value != value else value for value in row)
        for row in to_tuples(df.toArrow())
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` and the SQL result have the same schema and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = query(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted

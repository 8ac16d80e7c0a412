"""Inspect CSV files and infer their column types without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import is_parsable_as, null_if_token
from tallyhouse.functions.measures import sum_columns
from tallyhouse.ingest.extracts import describe_files, parse_records
from tallyhouse.sources.scratch import materialize


def explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each CSV record into one row per header `position`, with `column_name` and `field_value`."""
    return _map_fields_to_headers(lines, _describe_csv_files(lines))


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each CSV file.

    Columns containing nulls are never inferred as bigint. Columns with no records default to string.
    """
    files = _describe_csv_files(lines)
    value = F.col("field_value")
    value_type = (
        F.when(is_parsable_as(value, "bigint"), "bigint")
        .when(~is_parsable_as(value, "double"), "string")
        .otherwise("double")
    )
    column_stats = (
        _map_fields_to_headers(lines, files)
        .groupBy("file_path", "position", value_type.alias("kind"))
        .agg(F.count("*").alias("records"), F.count_if(value.isNull()).alias("nulls"))
        .groupBy("file_path", "position")
        # The three type names happen to sort alphabetically from narrowest to widest.
        .agg(F.max("kind").alias("inferred_type"), *sum_columns("records", "nulls"))
    )
    return (
        _explode_header(files, "file_path")
        .join(column_stats, ["file_path", "position"], "left")
        .fillna({"inferred_type": "string", "records": 0, "nulls": 0})
    )


def _describe_csv_files(lines: DataFrame) -> DataFrame:
    return materialize(
        describe_files(lines.filter(F.col("file_path").endswith(".csv")))
    )


def _map_fields_to_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    cells = _explode_header(
        parse_records(lines, files, "header"), "file_path", "line_no", "fields"
    )
    return cells.withColumn(
        "field_value", null_if_token(F.get("fields", F.col("position") - 1))
    ).drop("fields")


def _explode_header(df: DataFrame, *extra_cols: str) -> DataFrame:
    exploded = df.select(
        *extra_cols, F.posexplode("header").alias("position", "column_name")
    )
    return exploded.withColumn("position", F.col("position") + 1)

"""Parse landed text files: resolve each file's target table, header and records.

The input is always `lines`, with one row per `file_path` and `line_no`. Headers are joined to the
lines in their existing partitions, so a whole file is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    line_content,
    null_if_token,
    parse_as,
    split_fields,
)
from tallyhouse.functions.logic import any_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.raw import RAW_TABLES, RawTable
from tallyhouse.sources.scratch import materialize


def file_name() -> Column:
    """Return the base name of `file_path`. Routing and the ledger use only this name, never the directory."""
    return F.substring_index("file_path", "/", -1)


def target_table(name: Column) -> Column:
    """Return the raw table that a file name routes to, or null if none matches."""
    routes = [
        F.when(name.startswith(table.file_prefix), table.name) for table in RAW_TABLES
    ]
    return F.when(name.endswith(".csv"), F.coalesce(*routes))


def table_prefilter(tables: Sequence[RawTable]) -> Column:
    """Build a cheap predicate for Parquet pushdown that matches these tables' files, and possibly others."""
    return any_of(F.col("file_path").contains(table.file_prefix) for table in tables)


def describe_files(lines: DataFrame) -> DataFrame:
    """Summarize each `file_path`: `file_name`, `target_table`, `lines`, and the `header` at `header_line`, if any."""
    content = line_content(F.col("line_text"))
    # Aggregate on the line number only: a min over strings would require sorting all lines.
    header_line = F.min(F.when(_has_text(content), F.col("line_no"))).alias(
        "header_line"
    )
    files = materialize(
        lines.groupBy("file_path").agg(F.count("*").alias("lines"), header_line)
    )
    max_header_line = files.agg(F.max("header_line")).first()[0] or 0
    header_candidates = lines.filter(
        F.col("line_no") <= max_header_line
    ).withColumnRenamed("line_no", "header_line")
    return files.join(header_candidates, ["file_path", "header_line"], "left").select(
        "file_path",
        file_name().alias("file_name"),
        target_table(file_name()).alias("target_table"),
        "lines",
        "header_line",
        split_fields(F.lower(content)).alias("header"),
    )


def mark_processed(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `in_ledger` flag that is true if this exact `file_name` has already been loaded."""
    processed_files = ledger.select(
        "file_name", F.lit(True).alias("in_ledger")
    ).distinct()
    return lookup_join(files, processed_files, "file_name").fillna({"in_ledger": False})


def route_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each file's target table, `in_ledger` flag and `delivery` number among files with the same name."""
    files = describe_files(lines).drop("header_line", "header")
    numbered = with_row_number(
        mark_processed(files, ledger), "delivery", ["file_path"], ["file_name"]
    )
    delivery = F.col("delivery").cast("int")
    return numbered.select(
        "file_path", "file_name", "target_table", "in_ledger", delivery, "lines"
    )


def parse_records(
    lines: DataFrame, files: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Parse the non-blank lines after each header into `content` and `fields`, adding `extra_cols` from `files`."""
    content = line_content(F.col("line_text"))
    return (
        lookup_join(
            lines,
            files.select("file_path", "header_line", *extra_cols),
            "file_path",
            "inner",
        )
        .filter((F.col("line_no") > F.col("header_line")) & _has_text(content))
        .withColumns({"content": content, "fields": split_fields(content)})
    )


def parse_typed_records(
    lines: DataFrame, files: DataFrame, table: RawTable
) -> DataFrame:
    """Parse the `files` routed to `table` into its schema, plus `file_path` and `arrived_at`.

    Fields are mapped to columns by name. Columns missing from a file are null.
    """
    indexes = F.transform(
        F.lit(table.columns),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records = parse_records(
        lines.filter(table_prefilter([table])),
        files.filter(F.col("target_table") == table.name),
        indexes.alias("indexes"),
    )
    typed_cols = [
        parse_as(
            null_if_token(F.get("fields", F.get("indexes", col_index))), type_name
        ).alias(name)
        for col_index, (name, type_name) in enumerate(table.types.items())
    ]
    return records.select(*typed_cols, "file_path", "arrived_at")


def _has_text(content: Column) -> Column:
    return ~F.trim(content).eqNullSafe("")

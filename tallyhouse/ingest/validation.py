"""Validate extracts against the declared schemas of the raw tables.

Each file's header is mapped to a list of rules, one per field, so a single pass validates the records
of all tables regardless of column order.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    PARSED_TYPES,
    is_parsable_as,
    is_null_token,
    safe_field_pattern,
)
from tallyhouse.ingest.extracts import describe_files, parse_records
from tallyhouse.sources.raw import RAW_TABLES
from tallyhouse.sources.scratch import materialize

RECORD_ERRORS = ["extra_fields", "bad_value", "too_long"]


def find_validation_errors(lines: DataFrame) -> DataFrame:
    """Return `file_path`, `line_no` and `reason` for each error that prevents a routed file from loading."""
    routed_files = describe_files(lines).filter(F.isnotnull("target_table"))
    files = materialize(routed_files.withColumn("reason", header_error()))
    header_results = files.select(
        "file_path", F.col("header_line").alias("line_no"), "reason"
    )
    records = validate_records(lines, files.filter(F.isnull("reason")))
    # The explode blocks predicate pushdown, which would split and validate each line several times.
    record_results = records.withColumn("reason", F.explode(F.array("reason")))
    return header_results.unionByName(record_results).filter(F.isnotnull("reason"))


def header_error() -> Column:
    """Return the header error for a `describe_files` row, or null if the header is valid for its target table."""
    has_duplicate_columns = F.array_distinct("header") != F.col("header")
    has_unknown_columns = F.exists(_field_rules(), lambda rule: rule.isNull())
    return F.when(F.isnull("header"), "no_header").when(
        has_duplicate_columns | has_unknown_columns, "bad_header"
    )


def validate_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return `file_path`, `line_no` and the failure `reason` (null if valid) for each record in `files`.

    The files must have no `header_error`. A record with several errors reports the first in `RECORD_ERRORS`.
    A null line marks a file chunk whose header differs from the file's header.
    """
    patterns = _map_header_columns(safe_field_pattern, "string")
    safe_line_pattern = F.concat(
        F.lit(r"\A"), F.array_join(patterns, ","), F.lit(r"\z")
    )
    records = parse_records(
        lines,
        files,
        _field_rules().alias("rules"),
        safe_line_pattern.alias("safe_line"),
    )
    # Fast path: one whole-line regex accepts nearly all records, at a fraction of the cost of per-field validation.
    needs_field_validation = F.regexp_instr("content", "safe_line") == 0
    first_error_index = F.array_min(F.zip_with("fields", "rules", _field_error))
    reason = F.when(F.isnull("content"), "bad_header").when(
        needs_field_validation, F.get(F.lit(RECORD_ERRORS), first_error_index)
    )
    return records.select("file_path", "line_no", reason.alias("reason"))


def _field_rules() -> Column:
    return _map_header_columns(
        lambda type_name, limit: {"type": type_name, "limit": limit},
        "struct<type: string, limit: int>",
    )


def _map_header_columns(
    mapper: Callable[[str, int], object], result_type: str
) -> Column:
    """Apply `mapper` to the type and length limit of each header column. Unknown columns map to null."""
    values_by_table = {
        table.name: {
            name: mapper(type_name, table.text_limit(name))
            for name, type_name in table.types.items()
        }
        for table in RAW_TABLES
    }
    table_map = F.from_json(
        F.lit(json.dumps(values_by_table)), f"map<string, map<string, {result_type}>>"
    )
    column_map = F.try_element_at(table_map, F.col("target_table"))
    return F.transform("header", lambda name: F.try_element_at(column_map, name))


def _field_error(field: Column, rule: Column) -> Column:
    """Return a field's error as an index into `RECORD_ERRORS`, or null if the field is valid."""
    error_index = RECORD_ERRORS.index
    error = F.when(rule.isNull(), error_index("extra_fields")).when(
        is_null_token(field), None
    )
    for type_name in PARSED_TYPES:
        error = error.when(
            rule["type"] == type_name,
            F.when(~is_parsable_as(field, type_name), error_index("bad_value")),
        )
    return error.when(F.length(field) > rule["limit"], error_index("too_long"))

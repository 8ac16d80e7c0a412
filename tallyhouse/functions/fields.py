"""Expressions for parsing CSV lines into typed values.

Each file has its own header, and errors must be traceable to their source line. Spark's CSV reader supports
neither in a single multi-file scan, so extracts are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in an extract, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required format for each type. Spark's casts alone would also accept '1d', 'inf' or '2015'.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}
PARSED_TYPES = tuple(_TYPE_PATTERNS)

# The most common of those formats, restricted so that a match is also guaranteed to be in range.
_SAFE_DATE_PATTERN = r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_SAFE_TYPE_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]++\.?[0-9]*+",
    "date": _SAFE_DATE_PATTERN,
    "timestamp_ntz": _SAFE_DATE_PATTERN,
}

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def line_content(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    has_trailing_cr = line.endswith("\r")
    bom_length = has_bom.cast("int")
    stripped = F.substr(
        line, bom_length + 1, F.length(line) - bom_length - has_trailing_cr.cast("int")
    )
    return F.when(has_bom | has_trailing_cr, stripped).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving surrounding whitespace."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    stripped = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_null_token(field: Column) -> Column:
    """Check whether a field is one of `NULL_TOKENS`, which include the empty string."""
    return field.isin(*NULL_TOKENS)


def null_if_token(field: Column) -> Column:
    """Replace null tokens with null."""
    return F.when(~is_null_token(field), field)


def parse_as(value: Column, type_name: str) -> Column:
    """Trim and cast a value that passes `is_parsable_as`. For the string type, return it unchanged."""
    return value if type_name == "string" else F.trim(value).try_cast(type_name)


def is_parsable_as(value: Column, type_name: str) -> Column:
    """Check whether a value is well-formed and in range for a non-string type. Null input returns null."""
    is_well_formed = value.rlike(rf"\A *+{_TYPE_PATTERNS[type_name]} *+\z")
    if type_name == "double":
        return is_well_formed
    return is_well_formed & (value.isNull() | parse_as(value, type_name).isNotNull())


def safe_field_pattern(type_name: str, text_limit: int) -> str:
    """Build a regex for raw CSV fields that are guaranteed to be valid. Non-matching fields may also be valid."""
    value_pattern = _SAFE_TYPE_PATTERNS.get(type_name, f'[^,"]{{1,{text_limit}}}+')
    return f'(?:{value_pattern}|"{value_pattern}"|)'

"""Cleaning rules for codes, names and keys. Trimming removes only leading and trailing spaces (U+0020)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "N/A"


def normalize_code(code: Column) -> Column:
    """Trim and uppercase a code for comparison."""
    return F.upper(F.trim(code))


def map_value(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a value in `mapping`, returning null if there is no exact match."""
    lookup_map = F.create_map(
        *[F.lit(text) for entry in mapping.items() for text in entry]
    )
    return F.try_element_at(lookup_map, value)


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Null and unmapped codes become `UNKNOWN`."""
    return F.coalesce(map_value(normalize_code(code), labels), F.lit(UNKNOWN))


def standardize(value: Column, aliases: Mapping[str, str], fill_value: str) -> Column:
    """Replace aliases with canonical names, and null or blank strings with `fill_value`. Other values are unchanged."""
    return F.coalesce(
        map_value(F.trim(value), {**aliases, "": fill_value}), value, F.lit(fill_value)
    )


def strip_prefix(value: Column, prefix: str) -> Column:
    """Remove one leading, case-sensitive `prefix`."""
    return F.when(
        value.startswith(prefix), F.substr(value, F.lit(len(prefix) + 1))
    ).otherwise(value)


def strip_separator(value: Column, separator: str) -> Column:
    """Remove every occurrence of `separator`."""
    return F.replace(value, F.lit(separator), F.lit(""))


def coalesce_known(primary: Column, fallback: Column) -> Column:
    """Return the primary source's value unless it is null or `UNKNOWN`; otherwise use `fallback`, then `UNKNOWN`."""
    return F.when(primary != UNKNOWN, primary).otherwise(
        F.coalesce(fallback, F.lit(UNKNOWN))
    )

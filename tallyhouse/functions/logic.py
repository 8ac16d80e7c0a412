"""Helpers for combining boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_one_of(value: Column, choices: Collection[object]) -> Column:
    """Like `isin`, except that `None` among the choices matches null."""
    matches_non_null = value.isin([choice for choice in choices if choice is not None])
    return matches_non_null | value.isNull() if None in choices else matches_non_null

"""Date expressions that are independent of the session's time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# English calendar names. `date_format` casts to a timestamp, which does not exist for some dates in some time zones.
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTH_NAMES = "January February March April May June July August September October November December".split()


def date_literal(value: date) -> Column:
    """Build a date literal, passed to the JVM as a string to avoid time zone conversion."""
    return F.expr(f"DATE '{value.isoformat()}'")


def has_eight_digits(value: Column) -> Column:
    """Check whether an integer is positive and has the eight digits of a yyyyMMdd date."""
    return value.between(10_000_000, 99_999_999)


def parse_compact_date(value: Column) -> Column:
    """Parse an integer as yyyyMMdd, returning null unless it has eight digits and is a valid date.

    Date arithmetic is cheaper than string parsing and cannot raise: an invalid day overflows into
    the next month, where the day of month no longer matches.
    """
    year = (value / 10_000).cast("int")
    month = (value / 100).cast("int") % 100
    day = value % 100
    first_of_month = F.add_months(
        date_literal(date(2000, 1, 1)), (year - 2000) * 12 + month - 1
    )
    parsed = F.date_add(first_of_month, day - 1)
    is_valid = month.between(1, 12) & (
        day.between(1, 28) | (F.dayofmonth(parsed) == day)
    )
    return F.when(has_eight_digits(value) & is_valid, parsed)


def is_invalid_date(value: Column) -> Column:
    """Check whether an integer has eight digits but is not a valid yyyyMMdd date, such as 20130230."""
    return has_eight_digits(value) & parse_compact_date(value).isNull()


def null_if_out_of_range(date_col: Column, min_date: date, max_date: date) -> Column:
    """Return the date if it is between `min_date` and `max_date` inclusive, otherwise null."""
    return F.when(
        date_col.between(date_literal(min_date), date_literal(max_date)), date_col
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def day_name(date_col: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(_DAY_NAMES), F.weekday(date_col))


def month_name(date_col: Column) -> Column:
    """Return the full English name of the month."""
    return F.element_at(F.lit(_MONTH_NAMES), F.month(date_col))


def date_key(date_col: Column) -> Column:
    """Return a date's surrogate key in the star schema: the MD5 hash of its yyyy-MM-dd string."""
    return F.md5(date_col.cast("string"))


def age_on(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years, counting a birthday that falls on `as_of`."""
    birth_month_day = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")

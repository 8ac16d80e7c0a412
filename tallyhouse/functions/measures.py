"""Cleaning rules for sales line measures, and aggregates shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def amount_mismatch(amount: Column, quantity: Column, price: Column) -> Column:
    """Check whether the amount differs from `quantity * abs(price)`, with no tolerance. Null if any input is null."""
    return amount != quantity * F.abs(price)


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recompute an amount that is null, non-positive or inconsistent with quantity and price."""
    is_invalid = (
        amount.isNull() | (amount <= 0) | amount_mismatch(amount, quantity, price)
    )
    return F.when(is_invalid, F.abs(quantity * price)).otherwise(amount)


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Replace a null or non-positive price with the unrepaired amount divided by the quantity."""
    return F.when(price > 0, price).otherwise(F.try_divide(amount, quantity))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents for ranking, so that floating-point summation order cannot break a tie."""
    return F.round(amount, 2)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def grand_total(column: str) -> Column:
    """Sum a column over an unpartitioned window. Runs in a single task, so use it only on results of bounded size."""
    return F.sum(column).over(Window.partitionBy())


def share_of_total(column: str) -> Column:
    """Return each row's fraction of the `grand_total`, or null if that total is 0."""
    return F.try_divide(column, grand_total(column))


def line_count() -> Column:
    """Count sales lines, including duplicates, as `lines`."""
    return F.count("*").alias("lines")


def units() -> Column:
    """Sum the signed `quantity` as `units`."""
    return total("quantity").alias("units")


def revenue() -> Column:
    """Sum `sales_amount` as `revenue`."""
    return total("sales_amount").alias("revenue")


def sum_columns(*columns: str) -> list[Column]:
    """Build sums that roll up pre-aggregated columns, preserving their names."""
    return [total(column).alias(column) for column in columns]

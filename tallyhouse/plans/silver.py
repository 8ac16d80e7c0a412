"""Silver transformations, each of which cleans a single raw table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    is_invalid_date,
    null_if_out_of_range,
    parse_compact_date,
)
from tallyhouse.functions.logic import any_of
from tallyhouse.functions.measures import (
    null_if_not_finite,
    repair_amount,
    repair_price,
)
from tallyhouse.functions.text import decode, standardize, strip_prefix, strip_separator
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.intervals import close_intervals
from tallyhouse.sources import raw

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
BLANK_COUNTRY = "n/a"

# The ERP's customer key prefix, and the earliest birth date not treated as a placeholder.
ERP_KEY_PREFIX = "NAS"
EARLIEST_BIRTH_DATE = date(1924, 12, 31)

SALES_DATES = {
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
}


def source_record_column(table: raw.RawTable) -> Column:
    """Return the hidden struct column that stores a row's raw record for comparison in later upserts."""
    return F.struct(*table.columns).alias("_record")


def latest_customer_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id."""
    return latest_per_key(
        records.select(*raw.CUSTOMERS.columns), "cst_id", "cst_create_date"
    )


def conform_customers(records: DataFrame, *kept: Column | str) -> DataFrame:
    """Trim names and map codes to labels in raw customer records, appending any `kept` columns."""
    return records.select(
        F.col("cst_id").alias("id"),
        F.col("cst_key").alias("customer_key"),
        F.trim("cst_firstname").alias("firstname"),
        F.trim("cst_lastname").alias("lastname"),
        decode(F.col("cst_marital_status"), MARITAL_STATUSES).alias("marital_status"),
        decode(F.col("cst_gndr"), CRM_GENDERS).alias("gender"),
        "cst_create_date",
        *kept,
    )


def clean_customers(records: DataFrame, *kept: Column | str) -> DataFrame:
    """Return one conformed row per customer id, based on its latest record."""
    return conform_customers(latest_customer_records(records), *kept)


def latest_product_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each product version."""
    return latest_per_key(
        records.select(*raw.PRODUCTS.columns), "prd_id", "prd_start_dt"
    )


def conform_products(versions: DataFrame, *kept: Column | str) -> DataFrame:
    """Split the composite product key and recompute validity intervals. Expects one raw row per version.

    Source end dates are ignored because they often precede the start date.
    """
    return close_intervals(versions, "prd_key", "prd_start_dt", "prd_id").select(
        F.col("prd_id").alias("product_id"),
        F.translate(F.substring("prd_key", 1, 5), "-", "_").alias("category_id"),
        F.substr("prd_key", F.lit(7)).alias("prd_key_id"),
        F.col("prd_nm").alias("product_name"),
        F.coalesce(null_if_not_finite(F.col("prd_cost")), F.lit(0.0)).alias(
            "product_cost"
        ),
        decode(F.col("prd_line"), PRODUCT_LINES).alias("product_line"),
        "start_date",
        "end_date",
        *kept,
    )


def clean_products(records: DataFrame, *kept: Column | str) -> DataFrame:
    """Return one conformed row per product version, based on its latest record."""
    return conform_products(latest_product_records(records), *kept)


def cleaned_sales_columns() -> dict[str, Column]:
    """Map each cleaned sales column name to its expression over the raw columns.

    Amount and price are both repaired from raw values, so the amount may still differ from quantity * price.
    """
    measures = (
        null_if_not_finite(F.col("sls_sales")),
        F.col("sls_quantity"),
        null_if_not_finite(F.col("sls_price")),
    )
    return {
        "order_number": F.col("sls_ord_num"),
        "product_key": F.col("sls_prd_key"),
        "customer_id": F.col("sls_cust_id"),
        **{
            name: parse_compact_date(F.col(source))
            for name, source in SALES_DATES.items()
        },
        "sales_amount": repair_amount(*measures),
        "quantity": F.col("sls_quantity"),
        "unit_price": repair_price(*measures),
    }


def clean_sales(lines: DataFrame, *kept: Column | str) -> DataFrame:
    """Parse dates and repair amounts and prices on every raw sales line, appending any `kept` columns."""
    return lines.select(
        *[expr.alias(name) for name, expr in cleaned_sales_columns().items()], *kept
    )


def lines_with_impossible_dates(lines: DataFrame) -> DataFrame:
    """Return raw sales lines with a date that has the right length but is not a valid calendar date."""
    return lines.filter(
        any_of(is_invalid_date(F.col(source)) for source in SALES_DATES.values())
    )


def demographics_key() -> Column:
    return strip_prefix(F.col("cid"), ERP_KEY_PREFIX)


def location_key() -> Column:
    return strip_separator(F.col("cid"), "-")


def conform_demographics(rows: DataFrame, as_of: date) -> DataFrame:
    """Conform ERP demographics to CRM keys, nulling birth dates that are placeholders or after `as_of`."""
    return rows.select(
        demographics_key().alias("cid"),
        null_if_out_of_range(F.col("bdate"), EARLIEST_BIRTH_DATE, as_of).alias("bdate"),
        decode(F.col("gen"), ERP_GENDERS).alias("gender"),
    )


def conform_locations(rows: DataFrame) -> DataFrame:
    """Conform ERP locations to CRM keys and map country codes to full names."""
    return rows.select(
        location_key().alias("cid"),
        standardize(F.col("cntry"), COUNTRY_ALIASES, BLANK_COUNTRY).alias("cntry"),
    )

"""Gold transformations that derive the star schema and the wide reporting table from silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, day_name, month_name
from tallyhouse.functions.text import coalesce_known
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.grid import star_join
from tallyhouse.operators.joins import enrich, lookup_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.silver import SALES_DATES

FACT_KEYS = (
    "product_key",
    "customer_key",
    "key_order_date",
    "key_ship_date",
    "key_due_date",
)
MEASURES = ("sales_amount", "quantity", "unit_price")
CUSTOMER_ATTRIBUTES = ("country", "gender", "marital_status", "birth_date")
PRODUCT_ATTRIBUTES = (
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
)


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, *kept: str
) -> DataFrame:
    """Enrich CRM customers with the ERP birth date and country, joining on the customer key.

    The CRM is the source of truth for gender; the ERP value is only a fallback.
    """
    join_key = F.col("cid").alias("customer_key")
    enriched = enrich(
        customers,
        (
            demographics.select(join_key, "bdate", F.col("gender").alias("erp_gender")),
            "customer_key",
        ),
        (locations.select(join_key, "cntry"), "customer_key"),
    )
    return enriched.select(
        F.col("id").alias("customer_id"),
        "customer_key",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        coalesce_known(F.col("gender"), F.col("erp_gender")).alias("gender"),
        "marital_status",
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
        *kept,
    )


def customer_countries(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Derive the customer dimension's `customer_id` and `country` without joining demographics."""
    joined = lookup_join(
        customers, locations.withColumnRenamed("cid", "customer_key"), "customer_key"
    )
    return joined.select(
        F.col("id").alias("customer_id"), F.col("cntry").alias("country")
    )


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join open-ended product versions to categories, giving the product dimension without its surrogate key."""
    current = products.filter(F.isnull("end_date"))
    return lookup_join(
        current, categories.withColumnRenamed("id", "category_id"), "category_id"
    ).select(
        "product_id",
        F.col("prd_key_id").alias("product_number"),
        "product_name",
        "category_id",
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "product_line",
        F.col("product_cost").alias("cost"),
        "start_date",
        "maintenance",
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Assign surrogate keys 1 to N to current products by start date. Keys are not stable across rebuilds."""
    current = current_products(products, categories)
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("start_date", "product_number", "product_id")
    ]
    return with_row_number(current, "product_key", sort_order).select(
        "product_key", *current.columns
    )


def dim_dates(sales: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct order, ship or due date."""
    date_col = F.col("date_value")
    dates = sales.select(F.explode(F.array(*SALES_DATES)).alias("date_value")).filter(
        date_col.isNotNull()
    )
    return dates.distinct().select(
        date_col,
        date_key(date_col).alias("date_key"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
        F.quarter(date_col).alias("quarter"),
        day_name(date_col).alias("day_name"),
        month_name(date_col).alias("month_name"),
    )


def fact_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales lines with customer and product dimension keys, which are null when unmatched.

    Each line joins to the current product version regardless of its date, and fans out if several
    current products share its product number. Date keys are computed directly from the dates, so the
    role-playing date dimension needs no joins.
    """
    joined = star_join(
        sales.withColumnRenamed("product_key", "product_number"),
        {
            "product_number": products.select("product_number", "product_key"),
            "customer_id": customers.select("customer_id", "customer_key"),
        },
        split_by="order_number",
        replaced=["product_number"],
    )
    date_keys = [date_key(F.col(role)).alias(f"key_{role}") for role in SALES_DATES]
    return joined.select(
        "order_number", "product_key", "customer_key", *date_keys, *MEASURES
    )


def product_catalogue(products: DataFrame) -> DataFrame:
    """Deduplicate current products by number, keeping the highest id, so reports do not double-count sales."""
    with_product_number = products.filter(F.isnotnull("product_number")).select(
        "product_number", *PRODUCT_ATTRIBUTES
    )
    return first_per_key(
        with_product_number, ["product_number"], [F.desc("product_id")]
    )


def sales_star(
    sales: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return exactly one row per sales line, denormalized with the dashboard's filter attributes."""
    denormalized = star_join(
        sales.withColumnRenamed("product_key", "product_number"),
        {
            "customer_id": customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
            "product_number": catalogue,
        },
        split_by="order_number",
        clustered_by="product_number",
    )
    return denormalized.select(
        "order_number",
        "customer_id",
        "product_number",
        "order_date",
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"),
        *MEASURES,
        *CUSTOMER_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
    )

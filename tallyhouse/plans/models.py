"""Declarative warehouse models: name, transformation, key and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.checks import Check, accepted_values, not_null, unique
from tallyhouse.plans import gold, silver
from tallyhouse.sources import raw


@dataclass(frozen=True)
class Model:
    """A table computed by `define` from the raw tables or models named in `inputs`.

    Attributes:
        key: Column validated for uniqueness before the table is published.
        quarantines: Returns the key expression for a raw row. When set, `define` may produce duplicate
            keys: identical rows are deduplicated and conflicting rows are quarantined.
        merges: Raw table whose new records are upserted into this table. When set, the table is stored
            sorted by key, with each row's raw record.
        objections: Returns the input rows that cause a strict build to reject the table.
        expected: Columns in which a null marks the row as incomplete.
    """

    name: str
    table: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    checks: tuple[Check, ...]
    key: str | None = None
    quarantines: Callable[[], Column] | None = None
    merges: raw.RawTable | None = None
    takes_as_of: bool = False
    objections: Callable[..., DataFrame] | None = None
    expected: tuple[str, ...] = ()

    @property
    def required_columns(self) -> list[str]:
        """The columns that have a not-null check."""
        return [check.column for check in self.checks if check.name == "not_null"]

    def apply(self, inputs: list[DataFrame], as_of: date) -> DataFrame:
        """Apply the model's transformation to `inputs` without resolving duplicate keys."""
        return self.define(*inputs, as_of) if self.takes_as_of else self.define(*inputs)


def _accepted_labels(column: str, labels: Mapping[str, str]) -> tuple[Check, ...]:
    return accepted_values(column, dict.fromkeys([*labels.values(), UNKNOWN]))


CUSTOMERS = Model(
    "silver_customers",
    "silver.crm_cust_info",
    inputs=(raw.CUSTOMERS.name,),
    define=silver.clean_customers,
    key="id",
    merges=raw.CUSTOMERS,
    checks=(
        *not_null(
            "id", "customer_key", "firstname", "lastname", "marital_status", "gender"
        ),
        *unique("id"),
        *_accepted_labels("marital_status", silver.MARITAL_STATUSES),
        *_accepted_labels("gender", silver.CRM_GENDERS),
    ),
)
PRODUCTS = Model(
    "silver_products",
    "silver.crm_product_info",
    inputs=(raw.PRODUCTS.name,),
    define=silver.clean_products,
    key="product_id",
    merges=raw.PRODUCTS,
    checks=(
        *not_null(
            "product_id",
            "category_id",
            "product_name",
            "product_cost",
            "product_line",
            "start_date",
        ),
        *unique("product_id"),
        *_accepted_labels("product_line", silver.PRODUCT_LINES),
    ),
)
SALES = Model(
    "silver_sales",
    "silver.crm_sales_details",
    inputs=(raw.SALES.name,),
    define=silver.clean_sales,
    objections=silver.lines_with_impossible_dates,
    checks=not_null(
        "order_number",
        "product_key",
        "customer_id",
        "sales_amount",
        "quantity",
        "unit_price",
    ),
)
DEMOGRAPHICS = Model(
    "silver_demographics",
    "silver.erp_customer_info",
    inputs=(raw.DEMOGRAPHICS.name,),
    define=silver.conform_demographics,
    takes_as_of=True,
    key="cid",
    quarantines=silver.demographics_key,
    checks=(
        *not_null("cid", "gender"),
        *unique("cid"),
        *_accepted_labels("gender", silver.ERP_GENDERS),
    ),
)
LOCATIONS = Model(
    "silver_locations",
    "silver.erp_customer_locations",
    inputs=(raw.LOCATIONS.name,),
    define=silver.conform_locations,
    key="cid",
    quarantines=silver.location_key,
    checks=(*not_null("cid", "cntry"), *unique("cid")),
)
CATEGORIES = Model(
    "silver_categories",
    "silver.erp_px_cat",
    inputs=(raw.CATEGORIES.name,),
    define=lambda categories: categories,
    key="id",
    quarantines=lambda: F.col("id"),
    checks=not_null("id"),
)

DIM_CUSTOMERS = Model(
    "gold_dim_customers",
    "gold.dim_customers",
    inputs=(CUSTOMERS.name, DEMOGRAPHICS.name, LOCATIONS.name),
    define=gold.dim_customers,
    checks=(*not_null("customer_id", "customer_key"), *unique("customer_id")),
    expected=("birth_date", "country"),
)
DIM_PRODUCTS = Model(
    "gold_dim_products",
    "gold.dim_products",
    inputs=(PRODUCTS.name, CATEGORIES.name),
    define=gold.dim_products,
    checks=(*not_null("product_id", "product_number"), *unique("product_id")),
    expected=("category",),
)
DIM_DATES = Model(
    "gold_dim_dates",
    "gold.dim_dates",
    inputs=(SALES.name,),
    define=gold.dim_dates,
    checks=(*not_null("date_key", "date_value"), *unique("date_key", "date_value")),
)
FACT_SALES = Model(
    "gold_fact_sales",
    "gold.fact_sales",
    inputs=(SALES.name, DIM_CUSTOMERS.name, DIM_PRODUCTS.name),
    define=gold.fact_sales,
    checks=not_null("order_number"),
    expected=gold.FACT_KEYS,
)

SILVER = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATES)
GOLD = (*DIMENSIONS, FACT_SALES)
# Builds and checks of these models process about one row per key, so each task holds every row it reads.
MASTER_DATA = (
    CUSTOMERS,
    PRODUCTS,
    DEMOGRAPHICS,
    LOCATIONS,
    CATEGORIES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
)
MODELS = {model.name: model for model in (*SILVER, *GOLD)}

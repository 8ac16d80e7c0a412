"""Report jobs. `location` is a built warehouse or a directory of raw tables.

Jobs that persist a table write to the `reporting` layer of `warehouse_dir`, or of a scratch warehouse by default.
Where `first_year` and `last_year` are optional, omitting both includes all sales lines, even those with no order date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import models
from tallyhouse.plans.runs import rebuild
from tallyhouse.plans.tables import DEFAULT_AS_OF, Tables
from tallyhouse.reports import (
    customers,
    dashboard,
    estimates,
    markets,
    orders,
    panels,
    products,
)
from tallyhouse.reports.dashboard import FIRST_YEAR, LAST_YEAR
from tallyhouse.sources.warehouse import Warehouse, create_scratch_warehouse


def sales_star(
    spark: SparkSession, location: str, warehouse_dir: str = ""
) -> DataFrame:
    """Write the dashboard's denormalized table: one row per sales line, with customer, product and date attributes."""
    return _publish(Tables(spark, location).star, "sales_star", warehouse_dir)


def dashboard_cube(
    spark: SparkSession, location: str, warehouse_dir: str = ""
) -> DataFrame:
    """Write the dashboard's measures for every combination of its year, country and category filters."""
    tables = Tables(spark, location)
    sales = dashboard.with_filter_columns(
        tables.sales, tables.countries, tables.catalogue
    )
    return _publish(dashboard.filter_cube(sales), "dashboard_cube", warehouse_dir)


def sales_summary(
    spark: SparkSession,
    location: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report headline metrics for the dashboard's year range and for all time."""
    return dashboard.headline_metrics(
        Tables(spark, location).sales, first_year, last_year
    )


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all dashboard panels, first building a scratch warehouse if `location` is a directory of raw tables."""
    warehouse = Warehouse(spark, location)
    if not warehouse.tables():
        warehouse = create_scratch_warehouse(spark, location)
        rebuild(warehouse, models.SILVER, as_of)
    return panels.publish_dashboard(warehouse, first_year, last_year, as_of)


def age_country_category_sales(
    spark: SparkSession,
    location: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report category affinity by age band and country, for targeted marketing."""
    tables = Tables(spark, location, as_of)
    sales = tables.sales_in(first_year, last_year)
    return dashboard.category_affinity(sales, tables.customers, tables.catalogue, as_of)


def sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report sales by year, quarter and month, with period-over-period growth."""
    return dashboard.period_trends(Tables(spark, location).sales)


def demographic_line_mix(spark: SparkSession, location: str) -> DataFrame:
    """Report revenue by product line for each combination of country, gender and marital status."""
    tables = Tables(spark, location)
    return dashboard.product_line_mix(tables.sales, tables.customers, tables.catalogue)


def top_markets(
    spark: SparkSession,
    location: str,
    count: int = 5,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """List the top countries by revenue."""
    tables = Tables(spark, location)
    return markets.leading_markets(
        tables.sales_in(first_year, last_year), tables.countries, count
    )


def spend_per_customer(
    spark: SparkSession,
    location: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Report average revenue per buyer in each country, as a measure of purchasing power."""
    tables = Tables(spark, location)
    return markets.revenue_per_buyer_by_country(
        tables.sales_in(first_year, last_year), tables.countries
    )


def top_products_per_market(
    spark: SparkSession, location: str, count: int = 3
) -> DataFrame:
    """List the best-selling products per country and year."""
    tables = Tables(spark, location)
    return markets.best_sellers(tables.sales, tables.countries, count)


def daily_sales_trailing(spark: SparkSession, location: str) -> DataFrame:
    """Report daily revenue per country, with trailing and prior-year metrics for trend charts."""
    tables = Tables(spark, location)
    return markets.trailing_revenue(tables.sales, tables.countries)


def shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Report shipping times and late shipment frequency by country and order month."""
    tables = Tables(spark, location)
    return markets.shipping_times(tables.sales, tables.countries)


def order_value_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact order value percentiles per country, revealing large orders that the mean would hide."""
    tables = Tables(spark, location)
    return markets.order_value_distribution(tables.sales, tables.countries)


def age_segments(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_AS_OF,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Report the distribution of buyers and revenue across five-year age bands."""
    tables = Tables(spark, location, as_of)
    return customers.age_bands(
        tables.sales_in(first_year, last_year), tables.customers, as_of
    )


def customer_behavior(spark: SparkSession, location: str) -> DataFrame:
    """Report each buyer's orders, spend, first and last order dates, and demographics."""
    tables = Tables(spark, location)
    return customers.buyer_profiles(tables.sales, tables.customers)


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per buyer, for campaign targeting."""
    return customers.rfm_scores(Tables(spark, location).sales)


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report retention by month for each monthly cohort of first-time buyers."""
    return customers.cohorts(Tables(spark, location).sales)


def customer_purchase_history(spark: SparkSession, location: str) -> DataFrame:
    """List each customer's orders in sequence, with days since the previous order and running revenue."""
    return customers.order_histories(Tables(spark, location).sales)


def rolling_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Report rolling active customer counts for each day with sales."""
    return customers.active_customers(Tables(spark, location).sales)


def category_sales(
    spark: SparkSession,
    location: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Rank categories and subcategories by sales, with subtotals and a grand total."""
    tables = Tables(spark, location)
    return products.category_ranking(
        tables.sales_in(first_year, last_year), tables.catalogue
    )


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Report margins per product and product line at current cost."""
    tables = Tables(spark, location)
    return products.margins_at_current_cost(tables.sales, tables.catalogue)


def margin_at_order_date(spark: SparkSession, location: str) -> DataFrame:
    """Report margins per product version, using the cost in effect on the order date."""
    tables = Tables(spark, location)
    return products.margins_at_order_date(tables.sales, tables[models.PRODUCTS.name])


def product_abc(spark: SparkSession, location: str) -> DataFrame:
    """Classify products as A, B or C by revenue contribution."""
    return products.abc_classes(Tables(spark, location).sales)


def unsold_products(spark: SparkSession, location: str) -> DataFrame:
    """List current products that have never been sold."""
    tables = Tables(spark, location)
    return products.find_unsold_products(tables.sales, tables.products)


def price_outliers(
    spark: SparkSession, location: str, factor: float = 2.0
) -> DataFrame:
    """List sales lines priced far from their product's median, which the repair rules cannot detect."""
    return products.find_price_outliers(Tables(spark, location).sales, factor)


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales lines to orders, flagging orders with inconsistent customers or dates."""
    return orders.order_rollup(Tables(spark, location).sales)


def open_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Report the unshipped backlog at the end of each day, and how much of it is overdue."""
    return orders.daily_backlog(Tables(spark, location).sales)


def basket_pairs(spark: SparkSession, location: str, min_baskets: int = 3) -> DataFrame:
    """List product pairs that are bought together and their lift, for cross-selling."""
    return orders.product_pairs(Tables(spark, location).sales, min_baskets)


def frequent_subcategory_sets(
    spark: SparkSession, location: str, one_in: int = 500, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of subcategories within orders, as candidates for bundles."""
    tables = Tables(spark, location)
    return orders.subcategory_sets(tables.sales, tables.catalogue, one_in, min_baskets)


def approx_buyers(
    spark: SparkSession, location: str, warehouse_dir: str = ""
) -> DataFrame:
    """Write monthly HyperLogLog sketches of buyers per country, and merge them to estimate counts for longer periods."""
    tables = Tables(spark, location)
    sketches = estimates.buyer_sketches(tables.sales, tables.countries)
    return estimates.estimate_buyers(
        _publish(sketches, "buyer_sketches", warehouse_dir)
    )


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per category and year."""
    tables = Tables(spark, location)
    return estimates.estimate_amount_quantiles(tables.sales, tables.catalogue)


def approx_dominant_keys(
    spark: SparkSession, location: str, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Find heavy hitters: customers and products that account for a significant share of all sales lines."""
    return estimates.find_heavy_hitters(Tables(spark, location).sales, share, slack)


def _publish(df: DataFrame, name: str, warehouse_dir: str) -> DataFrame:
    spark = df.sparkSession
    warehouse = (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else create_scratch_warehouse(spark)
    )
    table = warehouse.table(f"reporting.{name}")
    table.replace(df)
    return table.read()

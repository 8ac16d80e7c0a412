"""Sales reports by customer country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import (
    round_to_cents,
    line_count,
    revenue,
    share_of_total,
    sum_columns,
    units,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import order_statistics, percentile_position
from tallyhouse.operators.partitioning import repartition_by_key


def aggregate_by_buyer_period(
    sales: DataFrame, customers: DataFrame, period: Column | str, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per customer and period (day, month or year), then add the customer's `country`.

    Pre-aggregating reduces the join input and limits skew, since each customer has at most one row per period.
    """
    totals = sales.groupBy("customer_id", period).agg(*aggregates)
    return totals.join(_countries(customers), "customer_id", "left")


def daily_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate `lines`, `units` and `revenue` by `order_date` and `country`."""
    customer_daily = aggregate_by_buyer_period(
        sales, customers, "order_date", line_count(), units(), revenue()
    )
    return customer_daily.groupBy("order_date", "country").agg(
        *sum_columns("lines", "units", "revenue")
    )


def revenue_by_customer_attribute(
    sales: DataFrame, customers: DataFrame, attribute: Column | str
) -> DataFrame:
    """Aggregate `revenue` and the number of purchasing `customers` by a customer dimension attribute.

    Sales are pre-aggregated by customer, so both sides of the join have one row per join key.
    """
    customer_totals = (
        sales.groupBy("customer_id")
        .agg(revenue())
        .join(customers, "customer_id", "left")
    )
    return customer_totals.groupBy(attribute).agg(
        *sum_columns("revenue"), F.count("customer_id").alias("customers")
    )


def leading_markets(sales: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` countries by revenue, with their share of total revenue."""
    rank_window = Window.orderBy(
        round_to_cents("revenue").desc(), F.asc_nulls_last("country")
    )
    ranked = revenue_by_customer_attribute(sales, customers, "country").select(
        F.row_number().over(rank_window).alias("position"),
        "country",
        "revenue",
        share_of_total("revenue").alias("revenue_share"),
    )
    return ranked.filter(F.col("position") <= top_n)


def revenue_per_buyer_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, purchasing customer count and revenue per customer for each country."""
    country_totals = revenue_by_customer_attribute(sales, customers, "country")
    return country_totals.withColumn(
        "spend_per_customer", F.try_divide("revenue", "customers")
    )


def best_sellers(sales: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by revenue for each country and year."""
    with_year = sales.dropna(subset=["order_date", "product_key"]).withColumn(
        "year", F.year("order_date")
    )
    with_country = lookup_join(
        with_year.withColumnRenamed("product_key", "product_number"),
        _countries(customers),
        "customer_id",
    )
    keys = ["country", "year", "product_number"]
    totals = (
        repartition_by_key(with_country, keys, sales.count())
        .groupBy(*keys)
        .agg(revenue(), units())
    )
    top_products = top_n_per_key(
        totals,
        ["country", "year"],
        [round_to_cents("revenue").desc(), F.asc("product_number")],
        top_n,
    )
    return top_products.select(
        "country", "year", "position", "product_number", "revenue", "units"
    )


def trailing_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily revenue per country with rolling 7- and 28-day totals, year-to-date total and 52-week lag."""
    daily = daily_totals(sales, customers).select("country", "order_date", "revenue")

    def sum_revenue_over_range(start: int, end: int, *partition_cols: Column) -> Column:
        window = (
            Window.partitionBy("country", *partition_cols)
            .orderBy("day_number")
            .rangeBetween(start, end)
        )
        return F.coalesce(F.sum("revenue").over(window), F.lit(0.0))

    return (
        daily.filter(F.isnotnull("order_date"))
        .withColumn("day_number", F.unix_date("order_date"))
        .select(
            *daily.columns,
            sum_revenue_over_range(-6, 0).alias("revenue_7d"),
            sum_revenue_over_range(-27, 0).alias("revenue_28d"),
            sum_revenue_over_range(
                Window.unboundedPreceding, 0, F.year("order_date")
            ).alias("revenue_ytd"),
            sum_revenue_over_range(-364, -364).alias("revenue_year_ago"),
        )
    )


def shipping_times(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute days to ship and late shipment metrics per country and order month.

    A line is measurable only if its order, ship and due dates are non-null and it ships on or after its order date.
    """
    is_measurable = (F.col("ship_date") >= F.col("order_date")) & F.isnotnull(
        "due_date"
    )
    days_to_ship = F.when(is_measurable, F.datediff("ship_date", "order_date"))
    customer_monthly = aggregate_by_buyer_period(
        sales.filter(F.isnotnull("order_date")),
        customers,
        month_start("order_date").alias("order_month"),
        line_count(),
        F.count(days_to_ship).alias("measured_lines"),
        F.sum(days_to_ship).alias("total_days"),
        F.max(days_to_ship).alias("most_days"),
        F.count_if(is_measurable & (F.col("ship_date") > F.col("due_date"))).alias(
            "late_lines"
        ),
    )
    return customer_monthly.groupBy("country", "order_month").agg(
        *sum_columns("lines", "measured_lines"),
        F.try_divide(F.sum("total_days"), F.sum("measured_lines")).alias(
            "mean_days_to_ship"
        ),
        F.max("most_days").alias("max_days_to_ship"),
        *sum_columns("late_lines"),
        F.try_divide(F.sum("late_lines"), F.sum("measured_lines")).alias("late_share"),
    )


def order_value_distribution(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the count, mean and exact percentiles of order values per country.

    Lines with the same order number but different customers count as separate orders.
    """
    orders = (
        sales.filter(F.isnotnull("order_number"))
        .groupBy("order_number", "customer_id")
        .agg(revenue())
    )
    percentiles = {
        f"p{percent}": percentile_position(percent) for percent in (25, 50, 75, 99)
    }
    with_country = lookup_join(orders, _countries(customers), "customer_id")
    distribution = order_statistics(with_country, ["country"], "revenue", **percentiles)
    return distribution.withColumnsRenamed({"size": "orders", "mean": "mean_value"})


def _countries(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "country")

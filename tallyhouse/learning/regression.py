"""Closed-form least-squares models, fitted for all groups at once from a few sums per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import line_count, sum_columns, total

_EPSILON = 1e-6


def forecast_country_revenue(
    sales: DataFrame, customers: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Forecast each country's revenue for the twelve months after `last_year` from a linear trend and monthly levels.

    Months with no sales count as 0, so each calendar month has one observation per year. Its seasonal
    level is then its mean, and the trend is the slope of revenue on year, pooled over the twelve months.
    """
    if last_year <= first_year:
        raise ValueError("a trend needs at least two years")
    years = range(first_year, last_year + 1)
    mean_year = (first_year + last_year) / 2
    year_sum_of_squares = 12 * sum((year - mean_year) ** 2 for year in years)

    # The fit is linear in revenue, so pre-aggregate each customer's lines into thirteen sums before the join.
    amount = F.col("sales_amount")
    monthly_amounts = {
        f"month_{month}": F.when(F.col("month") == month, amount)
        for month in range(1, 13)
    }
    customer_totals = (
        sales.withColumns(
            {"year": F.year("order_date"), "month": F.month("order_date")}
        )
        .filter(F.col("year").between(first_year, last_year))
        .groupBy("customer_id")
        .agg(
            F.sum((F.col("year") - mean_year) * amount).alias("moment"),
            *[
                F.sum(month_amount).alias(name)
                for name, month_amount in monthly_amounts.items()
            ],
        )
    )
    seasonal_levels = F.array(*[total(name) / len(years) for name in monthly_amounts])
    return (
        customer_totals.join(customers, "customer_id", "left")
        .groupBy("country")
        .agg(
            seasonal_levels.alias("levels"),
            (total("moment") / year_sum_of_squares).alias("slope"),
        )
        .select("country", "slope", F.posexplode("levels").alias("index", "level"))
        .select(
            "country",
            F.make_date(F.lit(last_year + 1), F.col("index") + 1, F.lit(1)).alias(
                "forecast_month"
            ),
            _zero_if_negligible(
                F.col("level") + F.col("slope") * (last_year + 1 - mean_year)
            ).alias("forecast"),
        )
    )


def estimate_price_elasticities(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate price elasticity per subcategory by regressing log units on log price with product fixed effects.

    Only within-product price variation contributes, not differences between products, so the elasticity
    is null if no product in the subcategory has sold at more than one price.
    """
    price = F.col("unit_price")
    log_units = F.log("quantity")
    log_price = F.log(price)
    price_varies = F.min(price) < F.max(price)
    product_stats = (
        sales.filter((F.col("quantity") > 0) & (price > 0))
        .groupBy(F.col("product_key").alias("product_number"))
        .agg(
            line_count(),
            F.when(price_varies, F.regr_sxy(log_units, log_price)).alias("covariation"),
            F.when(price_varies, F.regr_sxx(log_units, log_price)).alias("variation"),
        )
    )
    slope = F.try_divide(F.sum("covariation"), F.sum("variation"))
    return (
        product_stats.join(catalogue, "product_number")
        .groupBy("category", "subcategory")
        .agg(
            *sum_columns("lines"),
            F.count("*").alias("products"),
            _zero_if_negligible(slope).alias("elasticity"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)

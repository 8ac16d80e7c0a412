"""Jobs that fit and apply models. `location` is a built warehouse or a data directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.regression import (
    forecast_country_revenue,
    estimate_price_elasticities,
)
from tallyhouse.learning.repeat_purchase import score_repeat_purchases
from tallyhouse.learning.segments import segment_buyers
from tallyhouse.plans.tables import Tables
from tallyhouse.reports.customers import rfm_scores
from tallyhouse.reports.dashboard import FIRST_YEAR, LAST_YEAR


def customer_segments(
    spark: SparkSession,
    location: str,
    as_of: date = date(LAST_YEAR + 1, 1, 1),
    settled_share: float = 0.02,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM) for targeted marketing."""
    return segment_buyers(
        rfm_scores(Tables(spark, location).sales), as_of, settled_share
    )


def revenue_forecast(
    spark: SparkSession,
    location: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Forecast each country's monthly revenue for the year after `last_year` from trend and seasonality."""
    tables = Tables(spark, location)
    return forecast_country_revenue(
        tables.sales, tables.countries, first_year, last_year
    )


def repeat_purchase_model(
    spark: SparkSession, location: str, test_year: int = LAST_YEAR
) -> DataFrame:
    """Predict each prior buyer's probability of purchasing in `test_year`, with the actual outcome for evaluation."""
    return score_repeat_purchases(Tables(spark, location).sales, test_year)


def price_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the price elasticity of units per line by subcategory, to identify where discounts would pay off."""
    tables = Tables(spark, location)
    return estimate_price_elasticities(tables.sales, tables.catalogue)


def product_recommendations(
    spark: SparkSession, location: str, count: int = 5
) -> DataFrame:
    """Recommend the top `count` current products that each buyer has not yet purchased."""
    tables = Tables(spark, location)
    return recommend(tables.sales, tables.catalogue, count)

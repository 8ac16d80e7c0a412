"""Approximate reports computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import line_count, sum_columns
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sketches import frequent_values, shard_id
from tallyhouse.reports.customers import filter_attributable_sales
from tallyhouse.reports.markets import aggregate_by_buyer_period
from tallyhouse.reports.products import with_product_attributes

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error of at most 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the line count (`lines`) and a HyperLogLog `sketch` of buyers per country and month."""
    return (
        aggregate_by_buyer_period(
            filter_attributable_sales(sales),
            customers,
            month_start("order_date").alias("month"),
            line_count(),
        )
        .groupBy("country", "month", shard_id())
        .agg(
            *sum_columns("lines"),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("country", "month")
        .agg(*sum_columns("lines"), F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country by month, by year and overall, using only the output of `buyer_sketches`."""
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("country", F.inline(F.array(*periods)), "lines", "sketch")
        .groupBy("country", "grain", "period_start")
        .agg(
            *sum_columns("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_amount_quantiles(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of line amounts per category and year. Each estimate is an observed value."""
    sketch_size = QUANTILE_SKETCH_SIZE
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        with_product_attributes(
            sales.filter(F.isnotnull("sales_amount")), catalogue, "category"
        )
        .groupBy("category", F.year("order_date").alias("year"), shard_id())
        .agg(
            line_count(),
            F.kll_sketch_agg_double("sales_amount", sketch_size).alias("sketch"),
        )
        .groupBy("category", "year")
        .agg(
            *sum_columns("lines"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select("category", "year", "lines", *estimates)
    )


def find_heavy_hitters(
    sales: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find all customers and products on at least `min_share` of sales lines, and none below `min_share - tolerance`."""
    return union_by_name(
        frequent_values(
            sales, F.col(column), min_share - tolerance / 2, max_error=tolerance / 2
        )
        .filter(F.isnotnull("value"))
        .select(
            F.lit(entity_type).alias("kind"),
            F.col("value").cast("string").alias("key_value"),
            F.col("estimate").alias("estimated_lines"),
        )
        for entity_type, column in (
            ("customer", "customer_id"),
            ("product", "product_key"),
        )
    )

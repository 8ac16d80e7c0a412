"""Headline metrics, trends and cross-tabulations for the dashboard."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import (
    grand_total,
    line_count,
    revenue,
    sum_columns,
    total,
    units,
)
from tallyhouse.operators.joins import enrich, lookup_join, union_by_name
from tallyhouse.operators.partitioning import repartition_by_key
from tallyhouse.operators.rollups import count_distinct_per_group
from tallyhouse.plans.silver import PRODUCT_LINES
from tallyhouse.reports.customers import age_band
from tallyhouse.reports.products import with_product_attributes
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.scratch import materialize

# The years that the dashboard covers.
FIRST_YEAR, LAST_YEAR = 2010, 2014

GRAIN_MONTHS = {"year": 12, "quarter": 3, "month": 1}
FILTERS = ("year", "country", "category")


def headline_metrics(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute revenue, units, orders and buyers, with one row for the given years and one for all sales lines."""
    in_year_range = F.year("order_date").between(first_year, last_year)
    periods = {f"{first_year}-{last_year}": in_year_range, "all": F.lit(True)}

    def aggregate_by_key(key: str, count_alias: str, **measures: str) -> DataFrame:
        """Aggregate sales lines by key, so each key is counted once in every period it appears in."""
        period_metrics = [
            F.struct(
                F.lit(period).alias("period"),
                (F.isnotnull(key) & F.bool_or(in_period))
                .cast("bigint")
                .alias(count_alias),
                *[
                    F.sum(F.when(in_period, F.col(source))).alias(name)
                    for name, source in measures.items()
                ],
            )
            for period, in_period in periods.items()
        ]
        return (
            sales.groupBy(key)
            .agg(F.array(*period_metrics).alias("figures"))
            .select(F.inline("figures"))
        )

    partial_aggs = [
        literal_dataframe(
            sales.sparkSession,
            [{"period": period} for period in periods],
            "period string",
        ),
        aggregate_by_key(
            "customer_id", "customers", revenue="sales_amount", units="quantity"
        ),
        aggregate_by_key("order_number", "orders"),
    ]
    totals = (
        union_by_name(partial_aggs)
        .groupBy("period")
        .agg(*sum_columns("revenue", "units", "orders", "customers"))
    )
    return totals.withColumn(
        "revenue_per_customer", F.try_divide("revenue", "customers")
    )


def period_trends(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders and units per year, quarter and month, with period-over-period revenue growth."""

    def build_period(grain: str) -> Column:
        start = F.trunc("month", grain).alias("period_start")
        return F.struct(
            F.lit(grain).alias("grain"),
            F.lit(GRAIN_MONTHS[grain]).alias("months"),
            start,
        )

    sales_lines = sales.withColumn("month", month_start("order_date"))
    periods = F.array(*map(build_period, GRAIN_MONTHS))
    partial_aggs = [
        sales_lines.groupBy("month")
        .agg(revenue(), units())
        .select(F.inline(periods), "revenue", "units"),
        count_distinct_per_group(
            sales_lines, "order_number", ["month"], periods, "orders"
        ),
    ]
    totals = (
        union_by_name(partial_aggs)
        .groupBy("grain", "months", "period_start")
        .agg(*sum_columns("revenue", "orders", "units"))
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    is_adjacent = F.add_months(
        F.lag("period_start").over(grain_window), "months"
    ) == F.col("period_start")
    return (
        totals.withColumn(
            "prior_revenue", F.when(is_adjacent, F.lag("revenue").over(grain_window))
        )
        .withColumn("growth_factor", F.try_divide("revenue", "prior_revenue"))
        .drop("months")
    )


def with_filter_columns(
    sales: DataFrame, countries: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add the `FILTERS` columns to each sales line. Dimensions are pruned to two columns to stay broadcastable longer."""
    sales_with_country = lookup_join(
        sales, countries.select("customer_id", "country"), "customer_id"
    )
    return with_product_attributes(
        sales_with_country, catalogue, "category"
    ).withColumn("year", F.year("order_date"))


def filter_cube(sales: DataFrame) -> DataFrame:
    """Compute line count, revenue and exact distinct order and buyer counts for every combination of `FILTERS`.

    The `by_<filter>` flag distinguishes a filter that is not applied from one that is set to null.
    """

    def build_grouping_key(filter_mask: tuple[bool, ...]) -> Column:
        flags = [
            F.lit(is_applied).alias(f"by_{name}")
            for name, is_applied in zip(FILTERS, filter_mask)
        ]
        values = [
            F.when(F.lit(is_applied), F.col(name)).alias(name)
            for name, is_applied in zip(FILTERS, filter_mask)
        ]
        return F.struct(*flags, *values)

    # Materialize so the three aggregations below do not recompute the upstream joins.
    sales = materialize(
        sales.select(*FILTERS, "order_number", "customer_id", "sales_amount")
    )
    grouping_sets = F.array(
        *map(build_grouping_key, product((True, False), repeat=len(FILTERS)))
    )
    partial_aggs = [
        sales.groupBy(*FILTERS)
        .agg(line_count(), revenue())
        .select(F.inline(grouping_sets), "lines", "revenue"),
        count_distinct_per_group(
            sales, "order_number", FILTERS, grouping_sets, "orders"
        ),
        count_distinct_per_group(
            sales, "customer_id", FILTERS, grouping_sets, "customers"
        ),
    ]
    group_columns = [*[f"by_{name}" for name in FILTERS], *FILTERS]
    return (
        union_by_name(partial_aggs)
        .groupBy(*group_columns)
        .agg(*sum_columns("lines", "revenue", "orders", "customers"))
    )


def sales_by_category_year(
    fact: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate fact rows, customers and revenue per order year and category directly from the star schema."""
    enriched = enrich(
        fact,
        (
            dates.select(F.col("date_key").alias("key_order_date"), "year"),
            "key_order_date",
        ),
        (products.select("product_key", "category"), "product_key"),
    )
    # The distinct count holds state per customer and group. Partitioning by both also splits up skewed customers.
    repartitioned = repartition_by_key(
        enriched, ["customer_key", "year", "category"], fact.count()
    )
    return repartitioned.groupBy("year", "category").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("customer_key").alias("customers"),
        revenue(),
    )


def product_line_mix(
    sales: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute revenue per country, gender and marital status, pivoted by product line."""
    product_line = F.col("product_line")
    line_names = list(PRODUCT_LINES.values())
    pivot_conditions = {
        name.lower().replace(" ", "_"): product_line == name for name in line_names
    }
    pivot_conditions["unassigned"] = product_line.isNull() | ~product_line.isin(
        line_names
    )
    return (
        with_product_attributes(sales, catalogue, "product_line")
        .groupBy("customer_id")
        .agg(
            *[
                total(F.when(condition, F.col("sales_amount"))).alias(name)
                for name, condition in pivot_conditions.items()
            ]
        )
        .join(customers, "customer_id", "left")
        .groupBy("country", "gender", "marital_status")
        .agg(F.count("customer_id").alias("customers"), *sum_columns(*pivot_conditions))
    )


def category_affinity(
    sales: DataFrame, customers: DataFrame, catalogue: DataFrame, as_of: date
) -> DataFrame:
    """Compute buyer count, revenue and affinity for each category within each age band and country segment.

    `category_share` is the category's share of segment revenue. `category_index` divides that by its share of total
    revenue, so a value below 1 means the category under-indexes in that segment.
    """
    segment_totals = (
        with_product_attributes(sales, catalogue, "category")
        .groupBy("customer_id", "category")
        .agg(revenue())
        .join(customers, "customer_id", "left")
        .groupBy(age_band(as_of).alias("age_band"), "country", "category")
        .agg(F.count("customer_id").alias("customers"), *sum_columns("revenue"))
    )
    segment_share = F.try_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy("age_band", "country"))
    )
    overall_share = F.try_divide(
        F.sum("revenue").over(Window.partitionBy("category")), grand_total("revenue")
    )
    return segment_totals.withColumns(
        {
            "category_share": segment_share,
            "category_index": F.try_divide(segment_share, overall_share),
        }
    )

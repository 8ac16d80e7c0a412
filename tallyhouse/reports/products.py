"""Reports on products and their categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    round_to_cents,
    line_count,
    revenue,
    sum_columns,
    units,
)
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.intervals import as_of_join
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordering import (
    group_sum,
    order_statistics,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from tallyhouse.sources.literal import literal_dataframe

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
A_PERCENT, B_PERCENT = 80, 95


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate `lines`, `units` and `revenue` by `product_number`."""
    return sales.groupBy(F.col("product_key").alias("product_number")).agg(
        line_count(), units(), revenue()
    )


def with_product_attributes(
    sales: DataFrame, catalogue: DataFrame, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join current product attributes onto each sales line."""
    products = catalogue.select(
        F.col("product_number").alias("product_key"), *attributes
    )
    return lookup_join(sales, products, "product_key", how)


def category_ranking(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up sales to subcategory, category and grand total, ranking each by revenue within its parent."""
    aggregates = sum_columns("lines", "units", "revenue")
    level = F.lit(["subcategory", "category", "total"])[F.bit_count(F.grouping_id())]
    rolled_up = (
        product_totals(sales)
        .join(catalogue, "product_number", "left")
        .rollup("category", "subcategory")
        .agg(level.alias("level"), *aggregates)
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    empty_total = literal_dataframe(
        sales.sparkSession, [{"level": "total"}], "level string"
    )
    totals = (
        union_by_name([rolled_up, empty_total])
        .groupBy("level", "category", "subcategory")
        .agg(*aggregates)
    )
    rank_window = Window.partitionBy(
        "level", F.when(F.col("level") == "subcategory", F.col("category"))
    )
    return totals.withColumn(
        "revenue_rank",
        F.rank().over(rank_window.orderBy(round_to_cents("revenue").desc())),
    )


def margins_at_current_cost(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute units, revenue, cost and margin per product and per product line."""
    product_cols = ["product_line", "product_id", "product_name"]
    level = F.when(F.grouping("product_id") == 0, "product").otherwise("line")
    total_cost = F.sum(F.col("units") * F.col("cost"))
    return (
        product_totals(sales)
        .join(catalogue, "product_number", "left")
        .groupingSets([product_cols, ["product_line"]], *product_cols)
        .agg(
            level.alias("level"),
            *sum_columns("units", "revenue"),
            total_cost.alias("total_cost"),
        )
        .select("level", *product_cols, "units", "revenue", "total_cost")
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
    )


def margins_at_order_date(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute sales and margin per product version, using the cost in effect on each line's order date.

    A key's cleaned versions are contiguous and the last is open-ended. An as-of join on start date, ignoring
    empty validity intervals, therefore finds a valid version even when a product number has several keys.
    """
    valid_versions = versions.filter(
        F.isnull("end_date") | (F.col("end_date") >= F.col("start_date"))
    ).select(
        F.col("prd_key_id").alias("product_key"),
        F.col("start_date").alias("order_date"),
        "product_id",
        "product_cost",
    )
    cost_history = first_per_key(
        valid_versions, ["product_key", "order_date"], [F.desc("product_id")]
    )
    daily_sales = sales.groupBy("product_key", "order_date").agg(
        line_count(), units(), revenue()
    )
    return (
        as_of_join(daily_sales, cost_history, "product_key", "order_date")
        .groupBy("product_id", "product_cost")
        .agg(*sum_columns("lines", "units", "revenue"))
        .withColumn("margin", F.col("revenue") - F.col("units") * F.col("product_cost"))
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    products = (
        product_totals(sales)
        .filter(F.isnotnull("product_number"))
        .select("product_number", "revenue")
    )
    ranked = with_running_aggregates(
        products.withColumn("cents", round_to_cents("revenue")),
        [],
        [F.desc("cents"), F.asc("product_number")],
        better=rows_before(),
        earlier=sum_before("revenue"),
        overall=group_sum("revenue"),
    )
    preceding_revenue = F.col("earlier")
    total_revenue = F.col("overall")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *products.columns,
        (F.col("better") + 1).alias("position"),
        F.try_divide(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def find_unsold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return current products with no matching sales line."""
    sold_products = sales.select(
        F.col("product_key").alias("product_number")
    ).distinct()
    return lookup_join(products, sold_products, "product_number", "anti").select(
        "product_id",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "start_date",
    )


def find_price_outliers(sales: DataFrame, factor: float) -> DataFrame:
    """Return sales lines priced more than `factor` times above or below their product's exact median price."""
    price = F.col("unit_price")
    median = F.col("median_price")
    valid_sales = sales.filter(F.isnotnull("product_key") & (price > 0))
    median_bounds = order_statistics(
        valid_sales,
        ["product_key"],
        "unit_price",
        lower=lambda count: F.shiftright(count + 1, 1),
        upper=lambda count: F.shiftright(count, 1) + 1,
    )
    medians = median_bounds.select(
        "product_key", (F.col("lower") / 2 + F.col("upper") / 2).alias("median_price")
    )
    return (
        lookup_join(valid_sales, medians, "product_key", "inner")
        .filter((price > median * factor) | (price < median / factor))
        .select("order_number", "product_key", "order_date", price, median)
    )

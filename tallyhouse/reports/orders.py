"""Order reports: totals, backlog and market basket analysis."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of
from tallyhouse.functions.measures import line_count, revenue, units
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.intervals import accumulate_by_day
from tallyhouse.reports.products import with_product_attributes
from tallyhouse.sources.scratch import materialize


def order_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales by order number. An order is `consistent` unless its lines differ in customer or order date."""
    is_consistent = all_of(
        F.min(column).eqNullSafe(F.max(column))
        for column in ("customer_id", "order_date")
    )
    return (
        sales.filter(F.isnotnull("order_number"))
        .groupBy("order_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            line_count(),
            F.count_distinct("product_key").alias("products"),
            units(),
            revenue(),
            is_consistent.alias("consistent"),
        )
    )


def daily_backlog(sales: DataFrame) -> DataFrame:
    """Count the lines and units ordered but not yet shipped as of each order, ship or due date in `sales`.

    A line enters the backlog on its order date, becomes overdue the day after its due date, and leaves
    both counts on its ship date. A cumulative sum of these deltas by date avoids a range join.
    """
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    due_date = F.col("due_date")
    overdue_from = F.when(
        due_date.isNotNull(), F.greatest(order_date, F.date_add(due_date, 1))
    )
    open_lines = F.when(order_date < ship_date, F.col("lines"))
    open_units = F.when(order_date < ship_date, F.col("units"))
    overdue_lines = F.when(overdue_from < ship_date, open_lines)
    cumulative_cols = ["open_lines", "open_units", "overdue_lines"]

    def build_event(event_date: Column, **deltas: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        values = [
            F.coalesce(deltas.get(name, zero), zero).alias(name)
            for name in (*cumulative_cols, "mentions")
        ]
        return F.struct(event_date.alias("date_value"), *values)

    one = F.lit(1)
    events = F.array(
        build_event(
            order_date, mentions=one, open_lines=open_lines, open_units=open_units
        ),
        build_event(
            ship_date,
            mentions=one,
            open_lines=-open_lines,
            open_units=-open_units,
            overdue_lines=-overdue_lines,
        ),
        build_event(due_date, mentions=one),
        build_event(overdue_from, overdue_lines=overdue_lines),
    )
    intervals = sales.groupBy(order_date, ship_date, due_date).agg(
        line_count(), units()
    )
    dated_events = intervals.select(F.inline(events)).filter(F.isnotnull("date_value"))
    backlog = accumulate_by_day(
        dated_events, "date_value", cumulative_cols, daily=["mentions"]
    )
    return backlog.filter("mentions > 0").drop("mentions")


def product_pairs(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    basket_items = sales.select(
        F.col("order_number").alias("basket"), F.col("product_key").alias("item")
    )
    confidence = F.col("baskets") / F.col("baskets_a")
    return frequent_pairs(basket_items, min_baskets).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * F.col("all_baskets") / F.col("baskets_b")).alias("lift"),
    )


def subcategory_sets(
    sales: DataFrame, catalogue: DataFrame, support_denominator: int, min_baskets: int
) -> DataFrame:
    """Mine subcategory itemsets with support of at least 1 / `support_denominator` and at least `min_baskets` orders.

    Basket size is bounded by the size of the category table, regardless of how many lines an order has.
    """
    baskets = materialize(
        with_product_attributes(
            sales.filter(F.isnotnull("order_number")), catalogue, "subcategory"
        )
        .filter(F.isnotnull("subcategory"))
        .groupBy("order_number")
        .agg(F.collect_set("subcategory").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_support_count = max(math.ceil(basket_count / support_denominator), min_baskets)
    # Subtract 0.5 so that floating-point rounding of minSupport cannot raise the count threshold.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / max(basket_count, min_support_count)
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_support_count)
        .select(
            F.array_join(F.sort_array("items"), "|").alias("subcategories"),
            F.array_size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            F.try_divide("freq", F.lit(basket_count)).alias("support"),
        )
    )

"""Customer reports: demographics, purchase frequency and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import age_on, month_start
from tallyhouse.functions.measures import (
    round_to_cents,
    revenue,
    share_of_total,
    sum_columns,
)
from tallyhouse.operators.intervals import accumulate_by_day
from tallyhouse.operators.ordering import (
    max_before,
    order_statistics,
    percentile_position,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from tallyhouse.reports.markets import revenue_by_customer_attribute
from tallyhouse.sources.scratch import materialize

AGE_BAND_YEARS = 5
ACTIVITY_WINDOW_DAYS = {"active_30d": 30, "active_365d": 365}


def filter_attributable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales lines that have both a customer ID and an order date."""
    return sales.dropna(subset=["customer_id", "order_date"])


def age_band(as_of: date) -> Column:
    """Return the age band (e.g. 30-34) on `as_of`, derived from `birth_date`."""
    lower_bound = (
        F.floor(age_on(F.col("birth_date"), as_of) / AGE_BAND_YEARS) * AGE_BAND_YEARS
    )
    return F.concat(
        lower_bound.cast("string"),
        F.lit("-"),
        (lower_bound + AGE_BAND_YEARS - 1).cast("string"),
    )


def age_bands(sales: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Compute buyer count, revenue and their shares of the total per age band on `as_of`."""
    return revenue_by_customer_attribute(
        sales, customers, age_band(as_of).alias("age_band")
    ).select(
        "age_band",
        "customers",
        "revenue",
        share_of_total("customers").alias("customer_share"),
        share_of_total("revenue").alias("revenue_share"),
    )


def buyer_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `orders`, `revenue`, `first_order`, `last_order` and any `extra_aggs` per `customer_id`."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        revenue(),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        *extra_aggs,
    )


def buyer_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's order and product counts, revenue, first and last order dates, and demographics."""
    buyers = buyer_totals(sales, F.count_distinct("product_key").alias("products"))
    return buyers.join(customers, "customer_id", "left").select(
        "customer_id",
        "gender",
        "marital_status",
        "birth_date",
        "country",
        "orders",
        "products",
        "revenue",
        F.try_divide("revenue", "orders").alias("revenue_per_order"),
        "first_order",
        "last_order",
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer by quintile (1 to 5) of last order date, order count and revenue. Ties get the same score.

    At least 20% of buyers fall below a value if and only if it exceeds the 20th percentile, and so on.
    Four exact cut points per measure therefore determine the scores, avoiding a global sort of buyers.
    """
    buyers = materialize(
        buyer_totals(filter_attributable_sales(sales)).select(
            "customer_id", "last_order", "orders", "revenue"
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order").cast("double"),
        "frequency_score": F.col("orders").cast("double"),
        "monetary_score": round_to_cents("revenue"),
    }
    measure_values = buyers.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    quintiles = {
        f"p{percent}": percentile_position(percent) for percent in (20, 40, 60, 80)
    }
    percentiles = order_statistics(measure_values, ["measure"], "value", **quintiles)
    cut_points = dict(percentiles.select("measure", F.array(*quintiles)).collect())
    scores = {
        name: sum(
            (
                (value > cut_point).cast("int")
                for cut_point in cut_points.get(measure_index, [])
            ),
            F.lit(1),
        )
        for measure_index, (name, value) in enumerate(measures.items())
    }
    return buyers.withColumns(scores)


def cohorts(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue per monthly cohort and months since first purchase."""
    month = F.col("month")
    monthly_activity = (
        filter_attributable_sales(sales)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(revenue())
    )
    cohort_metrics = (
        monthly_activity.withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between(month, "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), *sum_columns("revenue"))
    )
    # Every cohort member is active in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def order_histories(sales: DataFrame) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and running revenue."""
    orders = (
        filter_attributable_sales(sales)
        .filter(F.isnotnull("order_number"))
        .groupBy("customer_id", "order_number")
        .agg(F.min("order_date").alias("order_date"), revenue())
    )
    sequenced_orders = with_running_aggregates(
        orders,
        ["customer_id"],
        ["order_date", "order_number"],
        earlier_orders=rows_before(),
        previous_date=max_before("order_date"),
        earlier_revenue=sum_before("revenue"),
    )
    return sequenced_orders.select(
        *orders.columns,
        (F.col("earlier_orders") + 1).alias("order_seq"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        (F.col("earlier_revenue") + F.col("revenue")).alias("running_revenue"),
    )


def active_customers(sales: DataFrame) -> DataFrame:
    """Compute exact daily counts of buyers, first-time buyers, and buyers active in the last 30 and 365 days.

    Each purchase opens an activity interval that ends on expiry or at the customer's next purchase. A customer's
    intervals never overlap, so counting open intervals gives the distinct customer count. Each customer's
    window partition holds at most one row per day.
    """
    order_date = F.col("order_date")
    customer_window = Window.partitionBy("customer_id").orderBy(order_date)
    purchase_intervals = (
        filter_attributable_sales(sales)
        .select("customer_id", order_date)
        .distinct()
        .select(
            order_date,
            F.lag(order_date).over(customer_window).isNull().alias("is_first"),
            F.lead(order_date).over(customer_window).alias("next"),
        )
        .groupBy(order_date, "next")
        .agg(F.count("*").alias("buyers"), F.count_if("is_first").alias("new_buyers"))
    )
    metric_columns = ["buyers", "new_buyers", *ACTIVITY_WINDOW_DAYS]

    def build_event(event_date: Column, **deltas: Column) -> Column:
        values = [
            deltas.get(name, F.lit(0)).cast("bigint").alias(name)
            for name in metric_columns
        ]
        return F.struct(event_date.alias("order_date"), *values)

    buyers = F.col("buyers")
    start_event = build_event(
        order_date,
        buyers=buyers,
        new_buyers=F.col("new_buyers"),
        **dict.fromkeys(ACTIVITY_WINDOW_DAYS, buyers),
    )
    end_events = [
        build_event(F.least("next", F.date_add(order_date, days)), **{name: -buyers})
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    ]
    events = purchase_intervals.select(F.inline(F.array(start_event, *end_events)))
    daily_counts = accumulate_by_day(
        events, "order_date", list(ACTIVITY_WINDOW_DAYS), daily=["buyers", "new_buyers"]
    )
    return daily_counts.filter(buyers > 0).select(order_date, *metric_columns)

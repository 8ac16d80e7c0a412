"""Metrics for late-arriving sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import line_count, revenue


def compute_arrival_lags(sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and lag of cleaned sales by arrival month (`arrived_at`) and order month."""
    arrival_date = F.col("arrived_at").cast("date")
    lag_days = F.datediff(arrival_date, "order_date")
    return sales.groupBy(
        month_start(arrival_date).alias("arrival_month"),
        month_start("order_date").alias("order_month"),
    ).agg(
        line_count(),
        revenue(),
        F.avg(lag_days).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )

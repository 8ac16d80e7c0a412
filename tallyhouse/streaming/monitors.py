"""Streams that maintain running totals and data quality metrics for incoming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import sum_columns
from tallyhouse.operators.checks import find_incomplete_rows
from tallyhouse.operators.joins import null_safe_join_condition
from tallyhouse.plans import models
from tallyhouse.plans.silver import clean_sales
from tallyhouse.reports.markets import daily_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literal import empty_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import schema_ddl
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import start_feed

DAILY_REVENUE_TABLE = "reporting.daily_market_revenue"
CHECK_COUNTS_TABLE = "audit.sales_check_counts"
FAILED_LINES_TABLE = "audit.sales_check_failures"


def feed_daily_revenue(
    raw_sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain sales totals by order date and country, restating past days for late-arriving lines."""
    key = ["order_date", "country"]
    totals_table = warehouse.table(DAILY_REVENUE_TABLE)
    totals_table.create(
        "order_date date, country string, lines bigint, units bigint, revenue double"
    )

    def upsert_totals(lines: DataFrame, batch: str) -> None:
        new_df = materialize(
            daily_totals(lines, warehouse.table(models.DIM_CUSTOMERS.table).read())
        )
        existing_df = (
            totals_table.read()
            .alias("old")
            .join(
                new_df.alias("new"), null_safe_join_condition("old", "new", key), "semi"
            )
        )
        updated_df = (
            existing_df.unionByName(new_df)
            .groupBy(*key)
            .agg(*sum_columns("lines", "units", "revenue"))
        )
        totals_table.upsert(updated_df, key, [batch])

    lines = clean_sales(raw_sales).select(
        "customer_id", "order_date", "quantity", "sales_amount"
    )
    return start_feed(lines, warehouse, "daily_revenue", upsert_totals, every)


def feed_sales_checks(
    raw_sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run the not-null checks on incoming sales lines, storing running counts and the lines that fail.

    A failing line is stored once, with all its `failed_columns`.
    """
    required = models.SALES.required_columns
    lines = clean_sales(raw_sales)
    counts_table = warehouse.table(CHECK_COUNTS_TABLE)
    failures_table = warehouse.table(FAILED_LINES_TABLE)
    failures_table.create(schema_ddl(_find_failed_lines(lines, required)))
    if not counts_table.exists():
        counts_table.replace(
            _aggregate_check_counts(
                _null_counts(
                    empty_dataframe(warehouse.spark, schema_ddl(lines)), required
                )
            )
        )

    def check_batch(batch_df: DataFrame, batch: str) -> None:
        def update_counts() -> None:
            if batch not in counts_table.batches():
                combined_df = (
                    counts_table.read()
                    .drop("passed")
                    .unionByName(_null_counts(batch_df, required))
                )
                counts_table.replace(
                    _aggregate_check_counts(combined_df), batches=[batch]
                )

        run_concurrently(
            warehouse.spark,
            [
                lambda: failures_table.append(
                    _find_failed_lines(batch_df, required), batch
                ),
                update_counts,
            ],
        )

    return start_feed(lines, warehouse, "sales_checks", check_batch, every)


def _find_failed_lines(lines: DataFrame, required: list[str]) -> DataFrame:
    failed_columns = F.array_compact(
        F.array(*[F.when(F.isnull(column), column) for column in required])
    )
    return find_incomplete_rows(lines, required).withColumn(
        "failed_columns", failed_columns
    )


def _null_counts(lines: DataFrame, required: list[str]) -> DataFrame:
    null_counts = [F.count_if(F.isnull(column)).alias(column) for column in required]
    counts_df = lines.agg(F.count("*").alias("lines_checked"), *null_counts)
    return counts_df.unpivot("lines_checked", required, "column_name", "failures")


def _aggregate_check_counts(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("column_name").agg(
        *sum_columns("lines_checked", "failures")
    )
    return totals_df.withColumn("passed", F.col("failures") == 0)

"""Incremental sales updates: append new and late-arriving lines, refresh monthly totals and backfill customer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.logic import is_one_of
from tallyhouse.functions.measures import line_count, revenue
from tallyhouse.incremental.masters import merge_customers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import models
from tallyhouse.plans.silver import clean_sales
from tallyhouse.plans.tables import Tables
from tallyhouse.sources import raw
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import WRITE_GROUP_COLUMN, Table
from tallyhouse.sources.warehouse import Warehouse

MONTHLY_TOTALS = "reporting.monthly_sales"
KEYED_LINES = "gold.keyed_sales"

_BACKFILL_COLUMNS = (
    "order_number",
    "customer_id",
    "order_date",
    "sales_amount",
    "old_customer_key",
    "new_customer_key",
)
_MONTH_PARTITIONING = {"order_month": "trunc(order_date, 'month')"}


def append_sales(warehouse: Warehouse) -> Table:
    """Append pending batches to the silver sales table and return that table.

    The first call builds it from all of bronze, partitioned by order month; rebuilds preserve that partitioning.
    """
    bronze_table = warehouse.bronze(raw.SALES)
    silver_table = warehouse.table(models.SALES.table)
    if silver_table.version().partition_by != _MONTH_PARTITIONING:
        history_df = clean_sales(bronze_table.read_in_stretches(), WRITE_GROUP_COLUMN)
        silver_table.replace(
            history_df, partition_by=_MONTH_PARTITIONING, batches=bronze_table.batches()
        )
    for batch in bronze_table.batches() - silver_table.batches():
        silver_table.append(
            clean_sales(warehouse.outstanding(raw.SALES, silver_table)), batch
        )
    return silver_table


def refresh_months(warehouse: Warehouse) -> DataFrame:
    """Append pending sales, re-aggregate the affected months, and return the totals for all months.

    Other month partitions are neither read nor written. `lines_added` is the number of sales lines that
    this call added to a month's totals.
    """
    sales_table = append_sales(warehouse)
    totals_table = warehouse.table(MONTHLY_TOTALS)
    if not totals_table.exists():
        totals_table.replace(
            _monthly_totals(sales_table.read()), batches=sales_table.batches()
        )

    pending_batches = sales_table.batches() - totals_table.batches()
    new_sales_df = clean_sales(warehouse.outstanding(raw.SALES, totals_table))
    added_counts_df = new_sales_df.groupBy(
        month_start("order_date").alias("touched_month")
    ).count()
    if pending_batches:
        months = [
            month
            for (month,) in added_counts_df.select(
                F.col("touched_month").cast("string")
            ).collect()
        ]
        affected_df = (
            sales_table.read(partitions=is_one_of(F.col("order_month"), months))
            if months
            else new_sales_df
        )
        totals_table.upsert(
            materialize(_monthly_totals(affected_df)), ["order_month"], pending_batches
        )

    lines_added = F.coalesce("count", F.lit(0)).alias("lines_added")
    return (
        totals_table.read()
        .join(
            added_counts_df,
            F.col("order_month").eqNullSafe(F.col("touched_month")),
            "left",
        )
        .select("order_month", "lines", lines_added, "revenue", "customers")
    )


def store_keyed_lines(warehouse: Warehouse) -> None:
    """Write cleaned sales lines with their `customer_key`, sorted by `customer_id`, which is retained for backfills."""
    merge_customers(warehouse)
    customers_table = warehouse.table(models.CUSTOMERS.table)
    keyed_sales_df = lookup_join(
        Tables(warehouse.spark, warehouse.root).sales,
        _customer_keys(customers_table.read()),
        "customer_id",
    )
    warehouse.table(KEYED_LINES).replace(
        keyed_sales_df, sorted_by=["customer_id"], batches=customers_table.batches()
    )


def backfill_customer_keys(warehouse: Warehouse) -> DataFrame:
    """Backfill `customer_key` on stored sales lines for late-arriving or rekeyed customers.

    Returns the updated lines, with `old_customer_key` and `new_customer_key`. Only files containing
    those lines are rewritten.
    """
    merge_customers(warehouse)
    customers_table = warehouse.table(models.CUSTOMERS.table)
    sales_table = warehouse.table(KEYED_LINES)
    pending_ids_df = (
        warehouse.outstanding(raw.CUSTOMERS, sales_table)
        .select(F.col("cst_id").alias("id"))
        .distinct()
    )
    new_keys_df = _customer_keys(
        lookup_join(customers_table.read(), pending_ids_df, "id", "semi")
    ).toDF("customer_id", "new_customer_key")
    matched_df = lookup_join(
        sales_table.read_located(), new_keys_df, "customer_id", "inner"
    )
    stale_df = materialize(
        matched_df.filter(~F.col("customer_key").eqNullSafe(F.col("new_customer_key")))
        .withColumnRenamed("customer_key", "old_customer_key")
        .select(*_BACKFILL_COLUMNS, "_file")
    )

    def apply_key_updates(df: DataFrame) -> DataFrame:
        updates_df = stale_df.select(
            "customer_id", F.struct("new_customer_key").alias("change")
        ).distinct()
        updated_key = F.when(F.isnull("change"), F.col("customer_key")).otherwise(
            F.col("change.new_customer_key")
        )
        return (
            lookup_join(df, updates_df, "customer_id")
            .withColumn("customer_key", updated_key)
            .select(*df.columns)
        )

    if customers_table.batches() - sales_table.batches():
        sales_table.rewrite(stale_df, apply_key_updates, customers_table.batches())
    return stale_df.drop("_file")


def _monthly_totals(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(month_start("order_date").alias("order_month")).agg(
        line_count(), revenue(), F.count_distinct("customer_id").alias("customers")
    )


def _customer_keys(customers_df: DataFrame) -> DataFrame:
    return customers_df.select(F.col("id").alias("customer_id"), "customer_key")

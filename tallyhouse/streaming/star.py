"""Streams that maintain the tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.incremental.masters import get_merge_candidates
from tallyhouse.plans import gold, models
from tallyhouse.plans.silver import clean_customers, clean_sales, source_record_column
from tallyhouse.sources import raw
from tallyhouse.sources.literal import empty_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import schema_ddl
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import start_feed


def feed_fact_sales(
    raw_sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean incoming sales lines, look up their keys in the stored dimensions and append them to the fact table."""
    fact_table = warehouse.table(models.FACT_SALES.table)

    def build_fact_rows(sales_df: DataFrame) -> DataFrame:
        dimension_dfs = [
            warehouse.table(model.table).read()
            for model in (models.DIM_CUSTOMERS, models.DIM_PRODUCTS)
        ]
        return gold.fact_sales(clean_sales(sales_df), *dimension_dfs)

    def append_batch(batch_df: DataFrame, batch: str) -> None:
        fact_table.append(build_fact_rows(batch_df), batch)

    if not fact_table.exists():
        fact_table.create(
            schema_ddl(
                build_fact_rows(empty_dataframe(warehouse.spark, raw.SALES.schema))
            )
        )
    return start_feed(raw_sales, warehouse, "fact_sales", append_batch, every)


def feed_dim_dates(
    raw_sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the dates in incoming sales lines that are missing from the date dimension."""
    dates_table = warehouse.table(models.DIM_DATES.table)
    dates_table.create(schema_ddl(gold.dim_dates(clean_sales(raw_sales))))

    def append_new_dates(batch_df: DataFrame, batch: str) -> None:
        new_dates_df = materialize(
            gold.dim_dates(batch_df).join(dates_table.read(), "date_value", "anti")
        )
        if not new_dates_df.isEmpty():
            dates_table.append(new_dates_df, batch)

    return start_feed(
        clean_sales(raw_sales), warehouse, "dim_dates", append_new_dates, every
    )


def feed_dim_customers(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming CRM records into the customer dimension, enriched from the stored ERP tables.

    Each row stores its raw source record, initialized from bronze if it exists. An incoming record must
    outrank the stored one, so arrival order does not matter and superseded records do not trigger a write.
    """
    spark = warehouse.spark
    bronze_table = warehouse.bronze(raw.CUSTOMERS)
    customers_table = warehouse.table(models.DIM_CUSTOMERS.table)

    def build_dimension_rows(candidates_df: DataFrame) -> DataFrame:
        erp_dfs = [
            warehouse.table(model.table).read()
            for model in (models.DEMOGRAPHICS, models.LOCATIONS)
        ]
        return gold.dim_customers(
            clean_customers(candidates_df, source_record_column(raw.CUSTOMERS)),
            *erp_dfs,
            "_record",
        )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        customers_table.upsert(
            build_dimension_rows(
                get_merge_candidates(customers_table, batch_df, "cst_id")
            ),
            ["customer_id"],
            [batch],
        )

    if (
        not customers_table.exists()
        or "_record" not in customers_table.read_located().columns
    ):
        initial_df = (
            bronze_table.read()
            if bronze_table.exists()
            else empty_dataframe(spark, raw.CUSTOMERS.schema)
        )
        customers_table.replace(
            build_dimension_rows(initial_df), sorted_by=["customer_id"]
        )
    return start_feed(records, warehouse, "dim_customers", upsert_batch, every)

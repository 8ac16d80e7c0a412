"""Jobs that build tables from a data directory, load its pending files, and then update the tables incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.incremental.masters import (
    label_changes,
    merge_customers,
    merge_products,
    remap_product_keys,
)
from tallyhouse.incremental.restatement import Attribution, restate_revenue
from tallyhouse.incremental.run import run_incremental_update, run_incrementally
from tallyhouse.incremental.sales import (
    backfill_customer_keys,
    refresh_months,
    store_keyed_lines,
)
from tallyhouse.ingest.load import load_extracts
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import models
from tallyhouse.plans.build import build_model, build_models
from tallyhouse.plans.tables import DEFAULT_AS_OF, Tables
from tallyhouse.quality.star_keys import audit_star_keys
from tallyhouse.sources import raw
from tallyhouse.sources.raw import read_extract_lines
from tallyhouse.sources.warehouse import LOAD_BATCH_SERIES, create_scratch_warehouse


def silver_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new customer records into the silver table and label each row with its change type."""
    warehouse = create_scratch_warehouse(spark, data_dir, [raw.CUSTOMERS])
    before_df = build_model(warehouse, models.CUSTOMERS)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), [raw.CUSTOMERS])
    merge_customers(warehouse)
    return label_changes(
        before_df, warehouse.table(models.CUSTOMERS.table).read(), "id"
    )


def silver_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new product versions, adjust adjacent validity periods, and label each row with its change type."""
    warehouse = create_scratch_warehouse(spark, data_dir, [raw.PRODUCTS])
    before_df = build_model(warehouse, models.PRODUCTS)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), [raw.PRODUCTS])
    merge_products(warehouse)
    return label_changes(
        before_df, warehouse.table(models.PRODUCTS.table).read(), "product_id"
    )


def sales_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and late-arriving sales to their month partitions and re-aggregate only those months."""
    warehouse = create_scratch_warehouse(spark, data_dir, [raw.SALES])
    refresh_months(warehouse)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), [raw.SALES])
    return refresh_months(warehouse)


def fact_customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys on stored sales lines for late-arriving or rekeyed customers, and return the updated lines."""
    warehouse = create_scratch_warehouse(spark, data_dir, [raw.SALES, raw.CUSTOMERS])
    store_keyed_lines(warehouse)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), [raw.CUSTOMERS])
    return backfill_customer_keys(warehouse)


def product_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old product surrogate keys to new ones after a load, for consumers that stored keys before the rebuild."""
    sources = [raw.PRODUCTS, raw.CATEGORIES]
    warehouse = create_scratch_warehouse(spark, data_dir, sources)
    before_df = build_model(warehouse, models.DIM_PRODUCTS)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), sources)
    return remap_product_keys(before_df, build_model(warehouse, models.DIM_PRODUCTS))


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run an incremental load that merges into existing CRM tables, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_incremental_update(warehouse)
    run_incrementally(warehouse, read_extract_lines(spark, data_dir), as_of)
    return warehouse.table(models.FACT_SALES.table).read()


def load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a load's revenue impact by year, country and category, split into new and reclassified sales."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    published_tables = Tables(spark, warehouse.root)
    old_sales_df = published_tables.sales
    before = Attribution.of(published_tables)
    load_extracts(warehouse, read_extract_lines(spark, data_dir))
    new_sales_df = models.SALES.define(
        warehouse.bronze(raw.SALES).read_after(LOAD_BATCH_SERIES, [])
    )
    return restate_revenue(
        old_sales_df,
        new_sales_df,
        before,
        Attribution.of(Tables(spark, warehouse.root)),
    )


def star_key_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Audit fact table foreign keys after the initial build, a load with a dimension rebuild, and a fact rebuild."""
    warehouse = create_scratch_warehouse(spark, data_dir)

    def build_and_audit(stage: str, *layers: tuple[models.Model, ...]) -> DataFrame:
        for layer in layers:
            build_models(warehouse, layer, as_of)
        return audit_star_keys(warehouse).select(F.lit(stage).alias("stage"), "*")

    fact_models = (models.FACT_SALES,)
    initial_audit_df = build_and_audit("built", models.DIMENSIONS, fact_models)
    load_extracts(warehouse, read_extract_lines(spark, data_dir))
    return union_by_name(
        [
            initial_audit_df,
            build_and_audit("dimensions_rebuilt", models.SILVER, models.DIMENSIONS),
            build_and_audit("fact_rebuilt", fact_models),
        ]
    )

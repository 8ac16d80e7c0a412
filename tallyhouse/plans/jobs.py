"""Jobs that build warehouse tables from a data directory, each in its own scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.drills import stop_after
from tallyhouse.operators.checks import find_duplicate_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import models
from tallyhouse.plans.build import (
    build_gold,
    build_model,
    build_models,
    build_silver,
    unique_key_validator,
)
from tallyhouse.plans.runs import run_strict_build, run_warehouse
from tallyhouse.plans.silver import latest_customer_records
from tallyhouse.plans.summaries import gold_summary, silver_summary, table_row_counts
from tallyhouse.plans.tables import DEFAULT_AS_OF
from tallyhouse.sources import raw
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.table import ValidationError
from tallyhouse.sources.warehouse import create_scratch_warehouse


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver CRM customers from the latest record per id, trimming names and mapping codes to labels."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.CUSTOMERS]), models.CUSTOMERS
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver product versions, each valid until the day before the next one starts."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.PRODUCTS]), models.PRODUCTS
    )


def silver_sales(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build silver sales, keeping every line, parsing dates and repairing amounts and prices."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.SALES]),
        models.SALES,
        strict=strict,
    )


def silver_demographics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Build silver ERP birth dates and genders by CRM key, quarantining keys with conflicting rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, [raw.DEMOGRAPHICS])
    return build_model(warehouse, models.DEMOGRAPHICS, as_of, strict=strict)


def silver_locations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build silver ERP locations by CRM key, quarantining keys with conflicting rows."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.LOCATIONS]),
        models.LOCATIONS,
        strict=strict,
    )


def silver_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build silver ERP product categories, deduplicated by id and otherwise unchanged."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.CATEGORIES]),
        models.CATEGORIES,
        strict=strict,
    )


def gold_dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the customer dimension by joining CRM and ERP customer attributes."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [raw.CUSTOMERS, raw.DEMOGRAPHICS, raw.LOCATIONS]
    )
    return build_model(warehouse, models.DIM_CUSTOMERS, as_of)


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions with their category and consecutive surrogate keys."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [raw.PRODUCTS, raw.CATEGORIES]
    )
    return build_model(warehouse, models.DIM_PRODUCTS)


def gold_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: every date referenced by a sales line, with its calendar attributes."""
    return build_model(
        create_scratch_warehouse(spark, data_dir, [raw.SALES]), models.DIM_DATES
    )


def gold_fact_sales(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the three dimensions, then the sales fact table that references them."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, models.DIMENSIONS, as_of)
    return build_model(warehouse, models.FACT_SALES, as_of)


def run_silver_layer(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and check the six silver tables, and summarize row counts and check results for each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return silver_summary(warehouse, build_silver(warehouse, as_of))


def run_gold_layer(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and check the star schema from stored silver tables, and count its incomplete rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, models.SILVER, as_of)
    return gold_summary(warehouse, build_gold(warehouse))


def warehouse_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load pending files, rebuild and check silver and gold, and return the stored sales fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_warehouse(warehouse, raw.read_extract_lines(spark, data_dir), as_of)
    return warehouse.table(models.FACT_SALES.table).read()


def run_warehouse_restart(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate crashes during the load and the build, rerun to completion and return table row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    lines = raw.read_extract_lines(spark, data_dir)
    for step in ("loaded crm files", "built dimensions"):
        with stop_after(step) as progress:
            run_warehouse(warehouse, lines, as_of, progress)
    run_warehouse(warehouse, lines, as_of)
    return table_row_counts(warehouse)


def run_warehouse_strict_build(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build with quality gates that keep invalid data out of the star schema, and report each table's status."""
    return run_strict_build(create_scratch_warehouse(spark, data_dir), as_of)


def publish_if_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish three sets of customer records to a table with a unique key, and report each result.

    The candidates are the latest record per id, all records, and the records whose id is not duplicated.
    A write that fails validation must leave the table unchanged.
    """
    records = raw.read_raw(spark, data_dir, raw.CUSTOMERS)
    duplicate_ids = find_duplicate_values(records, "cst_id").select("cst_id")
    candidates = (
        latest_customer_records(records),
        records,
        lookup_join(records, duplicate_ids, "cst_id", "anti"),
    )
    table = create_scratch_warehouse(spark).table("silver.customer_records")

    def try_publish(attempt: int, candidate: DataFrame) -> dict[str, object]:
        result = {"attempt": attempt, "repeated_keys": 0, "published": True}

        def validate(staged: DataFrame) -> None:
            result["candidate_rows"] = staged.count()
            unique_key_validator("cst_id")(staged)

        try:
            table.replace(candidate, validate=validate)
        except ValidationError as error:
            result.update(repeated_keys=error.problems, published=False)
        return result | {"stored_rows": table.read().count()}

    return literal_dataframe(
        spark,
        [
            try_publish(attempt, candidate)
            for attempt, candidate in enumerate(candidates, start=1)
        ],
        "attempt int, candidate_rows bigint, repeated_keys bigint, published boolean, stored_rows bigint",
    )

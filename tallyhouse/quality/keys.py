"""Reports of keys and codes that violate the warehouse's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.checks import (
    find_orphan_values,
    find_duplicate_values,
    find_unaccepted_values,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import models, silver
from tallyhouse.plans.build import get_quarantine_table
from tallyhouse.plans.tables import Tables
from tallyhouse.sources import raw


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return `source`, `key_value` and `occurrences` for each duplicate key, comparing ERP keys after cleaning."""
    unique_keys = [
        (raw.CUSTOMERS.name, tables[raw.CUSTOMERS.name], "cst_id"),
        (raw.PRODUCTS.name, tables[raw.PRODUCTS.name], "prd_id"),
        *[
            (
                model.inputs[0],
                model.apply(tables.inputs_of(model), tables.as_of),
                model.key,
            )
            for model in (models.DEMOGRAPHICS, models.LOCATIONS, models.CATEGORIES)
        ],
        # The silver customers table has the same keys as the dimension, and reading it avoids a join.
        (models.DIM_CUSTOMERS.name, tables[models.CUSTOMERS.name], "customer_key"),
        (models.DIM_PRODUCTS.name, tables.products, "product_number"),
    ]
    duplicates = (
        _label_value_counts(source, find_duplicate_values(df, key))
        for source, df, key in unique_keys
    )
    return union_by_name(duplicates).toDF("source", "key_value", "occurrences")


def find_unknown_codes(tables: Tables) -> DataFrame:
    """Return `column_name`, `raw_value` and `occurrences` for each raw code that has no mapping."""
    coded_columns = [
        (raw.CUSTOMERS, "cst_marital_status", silver.MARITAL_STATUSES),
        (raw.CUSTOMERS, "cst_gndr", silver.CRM_GENDERS),
        (raw.PRODUCTS, "prd_line", silver.PRODUCT_LINES),
        (raw.DEMOGRAPHICS, "gen", silver.ERP_GENDERS),
    ]
    unknown_codes = (
        _label_value_counts(
            column,
            find_unaccepted_values(tables[table.name], column, codes, normalize_code),
        )
        for table, column, codes in coded_columns
    )
    return union_by_name(unknown_codes).toDF("column_name", "raw_value", "occurrences")


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return `relation`, `key_value` and `orphan_rows` for each foreign key value with no matching parent row."""
    customers = tables[models.CUSTOMERS.name]
    products = tables.products
    relations = {
        "sales_customer": (tables.sales, "customer_id", customers, "id"),
        "sales_product": (tables.sales, "product_key", products, "product_number"),
        "product_category": (
            products,
            "category_id",
            tables[models.CATEGORIES.name],
            "id",
        ),
        "customer_demographics": (
            customers,
            "customer_key",
            tables[models.DEMOGRAPHICS.name],
            "cid",
        ),
        "customer_location": (
            customers,
            "customer_key",
            tables[models.LOCATIONS.name],
            "cid",
        ),
    }
    orphans = (
        _label_value_counts(relation, find_orphan_values(*args))
        for relation, args in relations.items()
    )
    return union_by_name(orphans).toDF("relation", "key_value", "orphan_rows")


def find_conflicting_erp_rows(tables: Tables) -> DataFrame:
    """Return the raw versions of each quarantined `cleaned_key` per `source_file`, labeled with their `source` table.

    Reads the quarantine tables from the last build, or computes the conflicts if those tables do not exist.
    """
    conflict_counts = []
    for model in (models.DEMOGRAPHICS, models.LOCATIONS, models.CATEGORIES):
        quarantine_table = get_quarantine_table(tables.warehouse, model)
        conflicts = (
            quarantine_table.read()
            if quarantine_table.exists()
            else tables.conflicts_of(model)
        )
        versions = conflicts.groupBy(
            F.lit(model.inputs[0]).alias("source"), *conflicts.columns
        )
        conflict_counts.append(versions.agg(F.count("*").alias("occurrences")))
    combined = union_by_name(conflict_counts)
    return combined.select(
        *combined.drop("source_file", "occurrences").columns,
        "source_file",
        "occurrences",
    )


def _label_value_counts(label: str, value_counts: DataFrame) -> DataFrame:
    value = F.col(value_counts.columns[0]).cast("string")
    return value_counts.select(
        F.lit(label).alias("label"), value.alias("value"), "occurrences"
    )

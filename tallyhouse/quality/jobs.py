"""Data quality jobs. `location` is a built warehouse or a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.checks import find_null_violations
from tallyhouse.plans import models
from tallyhouse.plans.build import check_models
from tallyhouse.plans.tables import Tables
from tallyhouse.quality import audits, identity, keys
from tallyhouse.quality.profile import profile_columns
from tallyhouse.sources import raw


def silver_checks(spark: SparkSession, location: str) -> DataFrame:
    """Run all checks declared on the silver tables and return the results."""
    return check_models(Tables(spark, location), models.SILVER)


def gold_checks(spark: SparkSession, location: str) -> DataFrame:
    """Run all checks declared on the star schema and return the results."""
    return check_models(Tables(spark, location), models.GOLD)


def null_violations(spark: SparkSession, location: str) -> DataFrame:
    """List the cleaned sales lines that fail each not-null check, so they can be corrected upstream."""
    return find_null_violations(
        Tables(spark, location).sales, models.SALES.required_columns
    )


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """List duplicate values of keys that should be unique, including collisions introduced by cleaning."""
    return keys.find_duplicate_keys(Tables(spark, location))


def quarantined_rows(spark: SparkSession, location: str) -> DataFrame:
    """List the conflicting ERP rows excluded from silver, so they can be resolved upstream."""
    return keys.find_conflicting_erp_rows(Tables(spark, location))


def unaccepted_values(spark: SparkSession, location: str) -> DataFrame:
    """List the raw codes that cleaning would silently map to N/A."""
    return keys.find_unknown_codes(Tables(spark, location))


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """List foreign keys that reference missing customers, products or categories."""
    return keys.find_orphan_keys(Tables(spark, location))


def bronze_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every raw column to show what needs cleaning."""
    tables = Tables(spark, location)
    return profile_columns({table.name: tables[table.name] for table in raw.RAW_TABLES})


def sales_repair_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count how often each cleaning rule changes a sales line, and how often the result is null."""
    return audits.repair_outcomes(Tables(spark, location)[raw.SALES.name])


def repeated_sales_lines(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate sales lines and how much they inflate revenue."""
    return audits.find_duplicate_lines(Tables(spark, location)[raw.SALES.name])


def fact_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile monthly row counts and amounts between raw sales and the fact table to expose repairs and join fan-out."""
    tables = Tables(spark, location)
    return audits.reconcile_fact(tables[raw.SALES.name], tables.products)


def product_interval_audit(spark: SparkSession, location: str) -> DataFrame:
    """List product versions with unreliable validity intervals, with the reason for each."""
    return audits.find_invalid_intervals(Tables(spark, location)[models.PRODUCTS.name])


def customer_source_match(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each customer key exists in CRM and ERP, and flag gender conflicts between them."""
    return identity.match_sources(
        *Tables(spark, location).inputs_of(models.DIM_CUSTOMERS)
    )


def duplicate_customer_candidates(spark: SparkSession, location: str) -> DataFrame:
    """List likely duplicate customers: ID pairs with the same birth date and names within edit distance 1."""
    return identity.find_duplicate_candidates(Tables(spark, location).customers)


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customer IDs that are transitively connected by current or historical shared keys."""
    return identity.resolve_identities(Tables(spark, location)[raw.CUSTOMERS.name])

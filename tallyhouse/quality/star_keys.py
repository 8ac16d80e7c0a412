"""Audit the stored fact table's foreign keys for referential integrity and key drift since it was built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import models
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.warehouse import Warehouse

KEY_AUDIT_TABLE = "audit.star_keys"

# Maps each foreign key in the fact table to (dimension model, dimension key, natural key).
_DATE_TARGET = (models.DIM_DATES, "date_key", "date_value")
_FOREIGN_KEY_TARGETS = {
    "product_key": (models.DIM_PRODUCTS, "product_key", "product_number"),
    "customer_key": (models.DIM_CUSTOMERS, "customer_key", "customer_id"),
    "key_order_date": _DATE_TARGET,
    "key_ship_date": _DATE_TARGET,
    "key_due_date": _DATE_TARGET,
}


def audit_star_keys(warehouse: Warehouse) -> DataFrame:
    """Count the fact rows with a null, orphaned, ambiguous or moved key, per foreign key column.

    A key is ambiguous if it matches multiple dimension rows, and moved if it maps to a different natural key than in
    the dimension version the fact table was built from. `passed` is true if a column has no orphaned or moved keys.
    Results are appended to `KEY_AUDIT_TABLE`; a failed audit does not block the pipeline.
    """
    fact_table = warehouse.table(models.FACT_SALES.table)
    fact_df = fact_table.read()
    input_versions = fact_table.version().built_from
    key_statuses = {
        key: _dimension_key_status(
            warehouse, model, key, natural_key, input_versions.get(model.table)
        )
        for model, key, natural_key in _FOREIGN_KEY_TARGETS.values()
    }
    # Read and aggregate each column separately, in its native type, to avoid exploding each fact row into five.
    key_counts = [
        fact_df.groupBy(F.col(name).alias("key"))
        .count()
        .join(key_statuses[key], "key", "left")
        .select(
            F.lit(name).alias("column_name"),
            F.isnull("key").alias("is_null"),
            "count",
            "matches",
            "has_moved",
        )
        for name, (_, key, _) in _FOREIGN_KEY_TARGETS.items()
    ]
    columns_df = literal_dataframe(
        warehouse.spark,
        [{"column_name": name} for name in _FOREIGN_KEY_TARGETS],
        "column_name string",
    )
    conditions = {
        "fact_rows": F.lit(True),
        "null_rows": F.col("is_null"),
        "orphan_rows": ~F.col("is_null") & F.isnull("matches"),
        "ambiguous_rows": F.col("matches") > 1,
        "moved_rows": F.col("has_moved"),
    }
    audit_results = (
        union_by_name([*key_counts, columns_df])
        .groupBy("column_name")
        .agg(
            *[
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumn("passed", F.col("orphan_rows") + F.col("moved_rows") == 0)
    )
    return warehouse.table(KEY_AUDIT_TABLE).log(audit_results, "audited_at")


def _dimension_key_status(
    warehouse: Warehouse,
    model: models.Model,
    key: str,
    natural_key: str,
    version: int | None,
) -> DataFrame:
    """Return each dimension key, its row count (`matches`) and whether it was remapped since `version` (`has_moved`)."""
    table = warehouse.table(model.table)
    if version in (None, table.version().number):
        current_by_key = table.read().groupBy(F.col(key).alias("key"))
        return current_by_key.agg(
            F.count("*").alias("matches"), F.lit(False).alias("has_moved")
        )
    snapshots = union_by_name(
        [
            table.read().withColumn("now", F.lit(1)),
            table.read(version=version).withColumn("then", F.lit(1)),
        ]
    )
    return (
        snapshots.groupBy(F.col(key).alias("key"), natural_key)
        .agg(F.count("now").alias("now"), F.count("then").alias("then"))
        .groupBy("key")
        .agg(
            F.sum("now").alias("matches"),
            F.bool_or(F.least("now", "then") == 0).alias("has_moved"),
        )
        .filter("matches > 0")
    )

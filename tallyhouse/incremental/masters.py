"""Merge newly loaded customer and product records into their silver tables.

Each silver row stores its raw source record, so incoming records are deduplicated against it without
rereading earlier batches. The tables are sorted by key, and only files containing changed rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import models, silver
from tallyhouse.plans.build import build_model
from tallyhouse.sources import raw
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse


def merge_customers(warehouse: Warehouse) -> None:
    """Upsert the customers that appear in pending batches."""
    silver_table = _get_or_build_table(warehouse, models.CUSTOMERS)
    pending_batches = warehouse.bronze(raw.CUSTOMERS).batches() - silver_table.batches()
    if pending_batches:
        candidates_df = get_merge_candidates(
            silver_table, warehouse.outstanding(raw.CUSTOMERS, silver_table), "cst_id"
        )
        silver_table.upsert(
            silver.clean_customers(
                candidates_df, silver.source_record_column(raw.CUSTOMERS)
            ),
            ["id"],
            pending_batches,
        )


def merge_products(warehouse: Warehouse) -> None:
    """Upsert the product versions in pending batches, and existing versions whose validity periods they can affect.

    A corrected version may move to another key, so validity periods are recomputed for both its old and new key.
    """
    silver_table = _get_or_build_table(warehouse, models.PRODUCTS)
    pending_batches = warehouse.bronze(raw.PRODUCTS).batches() - silver_table.batches()
    if not pending_batches:
        return
    incoming_df = warehouse.outstanding(raw.PRODUCTS, silver_table)
    # Hashing the key makes the join null-safe; a collision only pulls in extra versions, which stay unchanged.
    key_hash = F.xxhash64("prd_key").alias("key_hash")
    affected_keys_df = get_merge_candidates(silver_table, incoming_df, "prd_id").select(
        key_hash
    )
    existing_df = _semi_join(
        _read_raw_records(silver_table).select("*", key_hash),
        affected_keys_df,
        "key_hash",
    ).drop("key_hash")
    versions_df = silver.clean_products(
        existing_df.unionByName(incoming_df), silver.source_record_column(raw.PRODUCTS)
    )
    silver_table.upsert(versions_df, ["product_id"], pending_batches)


def get_merge_candidates(table: Table, incoming_df: DataFrame, key: str) -> DataFrame:
    """Union incoming raw records with the raw records currently stored in `table` for the same keys."""
    return _semi_join(_read_raw_records(table), incoming_df, key).unionByName(
        incoming_df
    )


def label_changes(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return `after_df` with a `change` column labeling each row as inserted, updated or unchanged."""
    row_struct = F.struct(*after_df.columns)
    old_row = F.col("old_row")
    change_type = (
        F.when(old_row.isNull(), "inserted")
        .when(old_row == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(key, row_struct.alias("old_row")), key, "left"
    )
    return joined_df.select(*after_df.columns, change_type.alias("change"))


def remap_product_keys(old_dim_df: DataFrame, new_dim_df: DataFrame) -> DataFrame:
    """Return each product's old and new surrogate key across two dimension builds, with the change type."""
    old_keys_df, new_keys_df = (
        dim_df.select(
            "product_id",
            F.col("product_number").alias(f"{prefix}_number"),
            F.col("product_key").alias(f"{prefix}_key"),
        )
        for prefix, dim_df in (("old", old_dim_df), ("new", new_dim_df))
    )
    is_retired = F.isnull("new_key")
    change_type = (
        F.when(F.isnull("old_key"), "added")
        .when(is_retired, "retired")
        .when(F.col("old_key") != F.col("new_key"), "shifted")
        .otherwise("same")
    )
    product_number = F.when(is_retired, F.col("old_number")).otherwise(
        F.col("new_number")
    )
    return old_keys_df.join(new_keys_df, "product_id", "full").select(
        "product_id",
        product_number.alias("product_number"),
        "old_key",
        "new_key",
        change_type.alias("change"),
    )


def _get_or_build_table(warehouse: Warehouse, model: models.Model) -> Table:
    """Return a model's table, running a full build first if it does not exist."""
    table = warehouse.table(model.table)
    if not table.exists():
        build_model(warehouse, model)
    return table


def _read_raw_records(table: Table) -> DataFrame:
    return table.read_located().select("_record.*")


def _semi_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `left_df` whose `join_key` value appears in `right_df`."""
    return lookup_join(left_df, right_df.select(join_key).distinct(), join_key, "semi")

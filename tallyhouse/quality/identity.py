"""Customer identity resolution: match customers across CRM and ERP, and detect customers with multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.similarity import one_edit_pairs
from tallyhouse.sources.scratch import materialize


def match_sources(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report which silver tables contain each `customer_key`, and whether its CRM and ERP genders conflict."""
    erp_key = F.col("cid").alias("customer_key")
    source_records = union_by_name(
        [
            customers.select("customer_key", F.col("gender").alias("crm_gender")),
            demographics.select(erp_key, F.col("gender").alias("erp_gender")),
            locations.select(erp_key, F.lit(True).alias("located")),
        ]
    )
    has_gender = {
        (system, gender): F.count_if(F.col(f"{system}_gender") == gender) > 0
        for system in ("crm", "erp")
        for gender in ("Male", "Female")
    }
    conflict = (has_gender["crm", "Male"] & has_gender["erp", "Female"]) | (
        has_gender["crm", "Female"] & has_gender["erp", "Male"]
    )
    return (
        source_records.filter(F.isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(
            F.count("crm_gender").alias("crm_customers"),
            (F.count("erp_gender") > 0).alias("in_demographics"),
            (F.count("located") > 0).alias("in_locations"),
            conflict.alias("gender_conflict"),
        )
    )


def find_duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Find pairs in the customer dimension with the same birth date and names within edit distance 1, ignoring case."""
    name_columns = ["first_name", "last_name"]
    normalized = customers.filter(
        (F.col("first_name") != "") & (F.col("last_name") != "")
    ).select(
        F.struct("customer_id", "customer_key").alias("person"),
        "birth_date",
        *[F.lower(name).alias(name) for name in name_columns],
    )
    return one_edit_pairs(
        materialize(normalized), "person", ["birth_date"], name_columns
    ).select(
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
        "birth_date",
        F.col("distance").alias("name_distance"),
        F.coalesce(
            F.col("a.customer_key") == F.col("b.customer_key"), F.lit(False)
        ).alias("same_key"),
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign each raw customer ID to a group of IDs that are transitively connected by shared keys.

    Each ID is linked only to the minimum ID per key, which yields the same components as linking all pairs.
    """
    id_key_pairs = raw_customers.filter(F.isnotnull("cst_id")).select(
        F.col("cst_id").alias("customer_id"), "cst_key"
    )
    shared_keys = (
        id_key_pairs.filter(F.trim("cst_key") != "")
        .groupBy("cst_key")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    edges = lookup_join(id_key_pairs, shared_keys.drop("last_id"), "cst_key", "inner")
    non_root_ids = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "group_id"
    )
    sizes = non_root_ids.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    memberships = union_by_name(
        [
            lookup_join(non_root_ids, sizes, "group_id"),
            sizes.withColumn("customer_id", F.col("group_id")),
        ]
    )
    return (
        id_key_pairs.select("customer_id")
        .distinct()
        .join(memberships, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )

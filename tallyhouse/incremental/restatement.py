"""Reconcile published revenue after a load: new sales, and existing sales reclassified by master data changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import revenue, sum_columns
from tallyhouse.operators.joins import enrich, union_by_name
from tallyhouse.plans.tables import Tables

_REVENUE_COLUMNS = (
    "old_revenue",
    "added_revenue",
    "moved_in",
    "moved_out",
    "new_revenue",
)


@dataclass(frozen=True)
class Attribution:
    """Point-in-time snapshot of the country for each `customer_id` and the category for each `product_key`."""

    countries: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Attribution:
        return cls(
            tables.countries,
            tables.catalogue.select(
                F.col("product_number").alias("product_key"), "category"
            ),
        )


def restate_revenue(
    old_sales_df: DataFrame,
    new_sales_df: DataFrame,
    before: Attribution,
    after: Attribution,
) -> DataFrame:
    """Reconcile old and new revenue by year, country and category.

    In each group, old_revenue + added_revenue + moved_in - moved_out = new_revenue.
    Sales lines are scanned once and joined to both attribution snapshots in the same pass.
    """

    def join_snapshots(old_df: DataFrame, new_df: DataFrame) -> tuple[DataFrame, str]:
        key, attribute = old_df.columns
        return (
            old_df.toDF(key, f"old_{attribute}").join(
                new_df.toDF(key, f"new_{attribute}"), key, "full"
            ),
            key,
        )

    sales_df = union_by_name(
        [
            old_sales_df.withColumn("is_old", F.lit(True)),
            new_sales_df.withColumn("is_old", F.lit(False)),
        ]
    )
    movements_df = (
        enrich(
            sales_df,
            join_snapshots(before.countries, after.countries),
            join_snapshots(before.categories, after.categories),
        )
        .withColumn("year", F.year("order_date"))
        .groupBy(
            "year",
            "is_old",
            "old_country",
            "old_category",
            "new_country",
            "new_category",
        )
        .agg(revenue())
    )
    is_old = F.col("is_old")
    is_unchanged = F.equal_null("old_country", "new_country") & F.equal_null(
        "old_category", "new_category"
    )

    def build_entry(prefix: str, **conditions: Column) -> Column:
        measures = [
            F.when(conditions.get(name, F.lit(False)), F.col("revenue")).alias(name)
            for name in _REVENUE_COLUMNS
        ]
        return F.struct(
            "year",
            *[
                F.col(f"{prefix}_{name}").alias(name)
                for name in ("country", "category")
            ],
            *measures,
        )

    old_entry = F.when(
        is_old, build_entry("old", old_revenue=is_old, moved_out=~is_unchanged)
    )
    new_entry = build_entry(
        "new",
        added_revenue=~is_old,
        moved_in=is_old & ~is_unchanged,
        new_revenue=F.lit(True),
    )
    entries_df = movements_df.select(
        F.inline(F.array_compact(F.array(old_entry, new_entry)))
    )
    return entries_df.groupBy("year", "country", "category").agg(
        *sum_columns(*_REVENUE_COLUMNS)
    )

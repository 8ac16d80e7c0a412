"""Audit the effects of cleaning and integration on sales lines and product versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import has_eight_digits, month_start
from tallyhouse.functions.measures import (
    amount_mismatch,
    null_if_not_finite,
    line_count,
    sum_columns,
    total,
)
from tallyhouse.operators.intervals import count_overlaps
from tallyhouse.operators.partitioning import repartition_by_key
from tallyhouse.plans.silver import SALES_DATES, clean_sales, cleaned_sales_columns
from tallyhouse.sources.scratch import materialize


def repair_outcomes(raw_sales: DataFrame) -> DataFrame:
    """Count sales `lines`, and those null after cleaning (`left_null`), per `field` and cleaning `outcome`."""
    cleaned_columns = cleaned_sales_columns()
    amount = null_if_not_finite(F.col("sls_sales"))
    price = null_if_not_finite(F.col("sls_price"))
    reasons = {
        field: _invalid_reason(F.col(source)).when(
            ~has_eight_digits(F.col(source)), "wrong_length"
        )
        for field, source in SALES_DATES.items()
    }
    mismatch = amount_mismatch(amount, F.col("sls_quantity"), price)
    reasons |= {
        "sales_amount": _invalid_reason(amount).when(mismatch, "mismatch"),
        "unit_price": _invalid_reason(price),
    }

    def build_outcome_struct(field: str) -> Column:
        is_null = F.col(f"{field}_is_null")
        # Only an invalid calendar date becomes null without matching another failure reason.
        outcome = F.coalesce(
            f"{field}_flaw", F.when(is_null, "impossible").otherwise("kept")
        )
        return F.struct(
            F.lit(field).alias("field"),
            outcome.alias("outcome"),
            is_null.alias("is_null"),
        )

    # Outcome combinations have low cardinality, so aggregate before unpivoting.
    combination_counts = raw_sales.groupBy(
        *[reason.alias(f"{field}_flaw") for field, reason in reasons.items()],
        *[
            cleaned_columns[field].isNull().alias(f"{field}_is_null")
            for field in reasons
        ],
    ).count()
    return (
        combination_counts.select(
            F.inline(F.array(*map(build_outcome_struct, reasons))), "count"
        )
        .groupBy("field", "outcome")
        .agg(
            total("count").alias("lines"),
            total(F.when(F.col("is_null"), F.col("count"))).alias("left_null"),
        )
    )


def _invalid_reason(value: Column) -> Column:
    return F.when(value.isNull(), "missing").when(value <= 0, "not_positive")


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Return each duplicated raw sales line with its number of `copies` and the resulting `excess_revenue`."""
    excess_revenue = F.coalesce(
        (F.col("copies") - 1) * cleaned_sales_columns()["sales_amount"], F.lit(0.0)
    )
    # Spark normalizes floating-point grouping keys, so partitioning by them would cause a second shuffle.
    partition_keys = [
        column for column, dtype in raw_sales.dtypes if dtype not in ("float", "double")
    ]
    counts = (
        repartition_by_key(raw_sales, partition_keys, raw_sales.count())
        .groupBy(*raw_sales.columns)
        .agg(F.count("*").alias("copies"))
    )
    return counts.filter("copies > 1").withColumn("excess_revenue", excess_revenue)


def reconcile_fact(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile row counts and sales amounts per order month across the raw, silver and fact tables.

    Each line produces one fact row per matching current product, or a single row if unmatched. Fact
    totals can therefore be derived from match counts without reading the fact table.
    """
    match_counts = products.groupBy(F.col("product_number").alias("product_key")).agg(
        F.count("*").alias("matches")
    )
    monthly_product_sales = (
        clean_sales(raw_sales, "sls_sales")
        .groupBy("product_key", month_start("order_date").alias("order_month"))
        .agg(
            line_count(),
            F.sum(null_if_not_finite(F.col("sls_sales"))).alias("raw_amount"),
            F.sum(null_if_not_finite(F.col("sales_amount"))).alias("silver_amount"),
        )
    )
    num_lines = F.col("lines")
    rows_per_line = F.coalesce("matches", F.lit(1))
    return (
        monthly_product_sales.join(match_counts, "product_key", "left")
        .groupBy("order_month")
        .agg(
            *sum_columns("lines", "raw_amount", "silver_amount"),
            total(num_lines * rows_per_line).alias("fact_rows"),
            total(F.col("silver_amount") * rows_per_line).alias("fact_amount"),
            total(F.when(rows_per_line > 1, num_lines)).alias("multiplied_lines"),
            total(F.when(F.isnull("matches"), num_lines)).alias("unmatched_lines"),
        )
    )


def find_invalid_intervals(versions: DataFrame) -> DataFrame:
    """Return product versions whose interval has no start, is empty or overlaps another for the same product number."""
    intervals = materialize(
        versions.select("product_id", "prd_key_id", "start_date", "end_date")
    )
    reason = F.when(F.isnull("start_date"), "no_start").when(
        F.col("end_date") < F.col("start_date"), "empty"
    )
    invalid = intervals.filter(reason.isNotNull()).withColumns(
        {"problem": reason, "overlapping": F.lit(0)}
    )
    well_formed = intervals.filter(reason.isNull() & (F.col("prd_key_id") != ""))
    overlapping = count_overlaps(well_formed, "prd_key_id").filter("overlapping > 0")
    return invalid.unionByName(overlapping.withColumn("problem", F.lit("overlap")))

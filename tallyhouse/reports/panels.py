"""The dashboard for a reporting period, published only if its panels reconcile with the grand total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import revenue, sum_columns, units
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.partitioning import repartition_by_key
from tallyhouse.plans import gold
from tallyhouse.plans.tables import Tables
from tallyhouse.reports.customers import age_band
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import raise_on_violations
from tallyhouse.sources.warehouse import Warehouse

DASHBOARD_TABLE = "reporting.dashboard"

# Panels with up to this many members use bitmap distinct counts: one bit per member for each order or customer.
MAX_BITMAP_MEMBERS = 256
_WORD_BITS = 64


def publish_dashboard(
    warehouse: Warehouse, first_year: int, last_year: int, as_of: date
) -> DataFrame:
    """Replace and return the dashboard table. If reconciliation fails, raise `ValidationError` and keep the old one."""
    tables = Tables(warehouse.spark, warehouse.root, as_of)
    target = warehouse.table(DASHBOARD_TABLE)
    sales_star = gold.sales_star(
        tables.sales_in(first_year, last_year), tables.customers, tables.catalogue
    )
    target.replace(compute_panel_metrics(sales_star, as_of), validate=reconcile_panels)
    return target.read()


def compute_panel_metrics(sales_star: DataFrame, as_of: date) -> DataFrame:
    """Compute revenue, units, orders and customers per `panel` and `member`, with shares of the grand total."""
    dimensions = {
        "total": F.lit(None).cast("string"),
        "month": F.substring(F.col("order_date").cast("string"), 1, 7),
        "country": F.col("country"),
        "age_band": age_band(as_of),
        "category": F.col("category"),
        "product_number": F.col("product_number"),
    }
    # Materialize once so that the aggregations below do not recompute the joins.
    sales = materialize(
        sales_star.withColumns(dimensions).select(
            *dimensions, "order_number", "customer_id", "sales_amount", "quantity"
        )
    )
    panel_keys = {
        panel: [F.lit(panel).alias("panel"), F.col(panel).alias("member")]
        for panel in dimensions
    }
    member_totals = materialize(
        union_by_name(
            sales.groupBy(*keys).agg(revenue(), units()) for keys in panel_keys.values()
        )
    )
    partial_metrics = [
        member_totals,
        literal_dataframe(
            sales_star.sparkSession, [{"panel": "total"}], "panel string"
        ),
    ]
    bitmap_panels = _low_cardinality_panels(member_totals)
    row_count = sales.count()
    for id_col, output_col in (
        ("order_number", "orders"),
        ("customer_id", "customers"),
    ):
        non_null_df = sales.filter(F.isnotnull(id_col))
        if bitmap_panels:
            partial_metrics.append(
                _bitmap_count_distinct(
                    non_null_df, row_count, id_col, bitmap_panels, output_col
                )
            )
        partial_metrics += [
            repartition_by_key(non_null_df, [panel, id_col], row_count)
            .groupBy(*keys)
            .agg(F.count_distinct(id_col).alias(output_col))
            for panel, keys in panel_keys.items()
            if panel not in bitmap_panels
        ]
    combined = (
        union_by_name(partial_metrics)
        .groupBy("panel", "member")
        .agg(*sum_columns("revenue", "units", "orders", "customers"))
    )
    metrics = materialize(combined)
    grand_total = metrics.filter("panel = 'total'").first()
    return metrics.select(
        "*",
        F.try_divide("revenue", "customers").alias("revenue_per_customer"),
        F.try_divide("revenue", F.lit(grand_total.revenue)).alias("revenue_share"),
        F.try_divide("customers", F.lit(grand_total.customers)).alias("customer_share"),
    )


def _low_cardinality_panels(member_totals: DataFrame) -> dict[str, list[str]]:
    """Return the non-null members of each panel with at most `MAX_BITMAP_MEMBERS` members."""
    panels = [
        panel
        for panel, cardinality in member_totals.groupBy("panel").count().collect()
        if cardinality <= MAX_BITMAP_MEMBERS
    ]
    return dict(
        member_totals.filter(F.col("panel").isin(panels))
        .groupBy("panel")
        .agg(F.collect_list("member"))
        .collect()
    )


def _bitmap_count_distinct(
    sales: DataFrame,
    row_count: int,
    id_col: str,
    panels: Mapping[str, Sequence[str]],
    output_col: str,
) -> DataFrame:
    """Count distinct `id_col` values for each member of `panels`, shuffling `sales` only once.

    Each row sets the bit for its member in each panel, with bit 0 reserved for null. The bitmaps are
    merged per ID with a bitwise OR, and each ID then counts once for every set bit.
    """
    bit_positions = {}
    word_exprs = {}
    word_metadata = []
    for panel, members in panels.items():
        bit_positions[panel] = F.coalesce(
            F.array_position(F.lit(members).cast("array<string>"), F.col(panel)),
            F.lit(0),
        )
        for start in range(0, len(members) + 1, _WORD_BITS):
            bit = (F.col(panel) - start).cast("int")
            mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            word_exprs[f"_{len(word_exprs)}"] = F.when(
                bit.between(0, _WORD_BITS - 1), mask
            ).otherwise(0)
            word_members = F.lit([None, *members][start : start + _WORD_BITS]).cast(
                "array<string>"
            )
            word_metadata.append(
                F.struct(F.lit(panel).alias("panel"), word_members.alias("members"))
            )
    encoded = (
        sales.withColumns(bit_positions)
        .withColumns(word_exprs)
        .select(id_col, *word_exprs)
    )
    bitmaps = (
        repartition_by_key(encoded, [id_col], row_count)
        .groupBy(id_col)
        .agg(F.array(*map(F.bit_or, word_exprs)).alias("words"))
    )
    pattern_counts = (
        bitmaps.select(F.posexplode("words").alias("word", "bits"))
        .groupBy("word", "bits")
        .count()
    )
    metadata = F.get(F.array(*word_metadata), F.col("word"))
    return (
        pattern_counts.select(
            "*",
            metadata["panel"].alias("panel"),
            F.posexplode(metadata["members"]).alias("bit", "member"),
        )
        .filter(F.getbit("bits", "bit") == 1)
        .groupBy("panel", "member")
        .agg(F.sum("count").alias(output_col))
    )


def reconcile_panels(figures: DataFrame) -> None:
    """Raise `ValidationError` unless each panel's revenue sums to the grand total, within floating-point tolerance."""
    total_revenue = figures.filter("panel = 'total'").first().revenue
    abs_diff = F.abs(F.sum("revenue") - total_revenue).alias("gap")
    raise_on_violations(
        figures.groupBy("panel")
        .agg(abs_diff)
        .filter(F.col("gap") > 1e-9 * abs(total_revenue)),
        "panels that don't add up",
    )

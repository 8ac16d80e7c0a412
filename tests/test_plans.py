"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.ingest import extracts
from tallyhouse.plans import models
from tallyhouse.plans.tables import Tables
from tallyhouse.reports import dashboard
from tallyhouse.sources.raw import read_extract_lines
from tests.compare import physical_plan


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def get_sales_scan_columns(df):
    """Return the set of columns read by each scan of the raw sales table."""
    scans = re.findall(r"ReadSchema: struct<(sls_.*)>", physical_plan(df))
    return [set(re.findall(r"sls_\w+", scan)) for scan in scans]


@pytest.mark.parametrize(
    "model", [models.SALES, models.FACT_SALES], ids=lambda model: model.name
)
def test_sales_are_not_shuffled_when_dimensions_are_broadcast(spark, small_dir, model):
    plan = physical_plan(Tables(spark, small_dir)[model.name])
    assert "Exchange" not in plan[: plan.index("crm_sales_details")]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "spend_per_customer",
            {"sls_cust_id", "sls_sales", "sls_quantity", "sls_price"},
        ),
        ("rolling_active_customers", {"sls_cust_id", "sls_order_dt"}),
        ("open_backlog", {"sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_quantity"}),
        (
            "silver_checks",
            {
                "sls_ord_num",
                "sls_prd_key",
                "sls_cust_id",
                "sls_sales",
                "sls_quantity",
                "sls_price",
            },
        ),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(spark, small_dir, name, columns):
    assert get_sales_scan_columns(JOBS[name](spark, small_dir)) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "top_markets",
        "category_sales",
        "daily_sales_trailing",
        "shipping_performance",
        "revenue_forecast",
    ],
)
def test_sales_are_partially_aggregated_before_first_shuffle(
    spark, small_dir, as_if_large, name
):
    plan = physical_plan(JOBS[name](spark, small_dir))
    downstream_plan = plan[: plan.index("crm_sales_details")]
    assert "partial_" in downstream_plan[downstream_plan.rindex("Exchange") :]


def test_each_extract_line_is_split_once(spark, small_dir):
    assert (
        physical_plan(JOBS["extract_faults"](spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_fact_check_filter_is_pushed_down_through_shuffled_lookups(
    spark, small_dir, as_if_large
):
    assert "PushedFilters: [IsNull(sls_ord_num)]" in physical_plan(
        JOBS["gold_checks"](spark, small_dir)
    )


def test_cube_reads_only_filter_attributes(spark, small_dir):
    tables = Tables(spark, small_dir)
    sales_df = dashboard.with_filter_columns(
        tables.sales, tables.countries, tables.catalogue
    )
    assert set(sales_df.columns) == {*tables.sales.columns, *dashboard.FILTERS}
    assert not re.search("bdate|birth_date|subcat", physical_plan(sales_df))


def test_header_detection_avoids_sort_aggregate(spark, small_dir, monkeypatch):
    monkeypatch.setattr(extracts, "materialize", lambda df: df)
    plan = physical_plan(extracts.describe_files(read_extract_lines(spark, small_dir)))
    assert "SortAggregate" not in plan and "LessThanOrEqual(line_no," in plan

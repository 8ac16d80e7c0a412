"""Test report boundary conditions on small datasets with hand-calculated results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.reports import customers, dashboard, jobs, markets, panels, products
from tallyhouse.sources.table import ValidationError
from tests.compare import to_multiset
from tests.samples import frame

DEFAULT_SALES_LINE = {
    "order_number string": "O1",
    "product_key string": "P1",
    "customer_id bigint": 1,
    "order_date date": None,
    "ship_date date": None,
    "due_date date": None,
    "sales_amount double": 1.0,
    "quantity int": 1,
}
BASE_DATE = date(2013, 1, 28)


def sales(spark, *lines):
    rows = [
        tuple(
            line.get(column.split()[0], default)
            for column, default in DEFAULT_SALES_LINE.items()
        )
        for line in lines
    ]
    return frame(spark, rows, ", ".join(DEFAULT_SALES_LINE))


@pytest.fixture
def peruvian(spark):
    return frame(spark, [(1, "Peru")], "customer_id bigint, country string")


def test_abc_class_changes_when_preceding_share_reaches_80_or_95_percent(spark):
    def classify(*amounts):
        sales_df = sales(
            spark,
            *[
                {"product_key": f"P{n}", "sales_amount": amount}
                for n, amount in enumerate(amounts)
            ],
        )
        return "".join(
            row.abc_class
            for row in products.abc_classes(sales_df).orderBy("position").collect()
        )

    assert classify(800.0, 150.0, 50.0) == "ABC"
    assert classify(799.0, 150.0, 51.0) == "AAB"
    assert classify(0.0, None) == "CC"


def test_trailing_revenue_respects_window_boundaries(spark, peruvian):
    amounts = {
        0: 1.0,
        6: 2.0,
        7: 4.0,
        27: 8.0,
        28: 16.0,
        363: 32.0,
        364: 64.0,
        365: 128.0,
    }
    sales_df = sales(
        spark,
        *[
            {"order_date": BASE_DATE - timedelta(days), "sales_amount": amounts[days]}
            for days in amounts
        ],
    )
    actual = markets.trailing_revenue(sales_df, peruvian).filter(
        F.col("order_date") == BASE_DATE
    )
    assert actual.collect() == [("Peru", BASE_DATE, 1.0, 3.0, 15.0, 15.0, 64.0)]


def test_cohorts_count_calendar_months(spark):
    orders = [
        (1, date(2012, 12, 31)),
        (1, date(2013, 1, 1)),
        (1, date(2013, 1, 31)),
        (2, date(2012, 12, 1)),
    ]
    orders += [(2, date(2013, 12, 1)), (None, BASE_DATE), (3, None)]
    actual = customers.cohorts(
        sales(
            spark,
            *[
                {"customer_id": customer_id, "order_date": day}
                for customer_id, day in orders
            ],
        )
    )
    december = date(2012, 12, 1)
    assert to_multiset(actual) == Counter(
        [
            (december, 0, 2, 2, 1.0, 2.0),
            (december, 1, 2, 1, 0.5, 2.0),
            (december, 12, 2, 1, 0.5, 1.0),
        ]
    )


def test_trends_compare_only_adjacent_periods(spark):
    amounts = {
        date(2012, 12, 31): 2.0,
        date(2013, 1, 1): 6.0,
        date(2013, 3, 31): 4.0,
        None: 1.0,
    }
    actual = dashboard.period_trends(
        sales(
            spark,
            *[{"order_date": day, "sales_amount": amounts[day]} for day in amounts],
        )
    )
    assert to_multiset(actual.filter("grain != 'year'")) == Counter(
        [
            ("month", date(2012, 12, 1), 2.0, 1, 1, None, None),
            ("month", date(2013, 1, 1), 6.0, 1, 1, 2.0, 3.0),
            ("month", date(2013, 3, 1), 4.0, 1, 1, None, None),
            ("month", None, 1.0, 1, 1, None, None),
            ("quarter", date(2012, 10, 1), 2.0, 1, 1, None, None),
            ("quarter", date(2013, 1, 1), 10.0, 1, 2, 2.0, 5.0),
            ("quarter", None, 1.0, 1, 1, None, None),
        ]
    )


def test_shipping_on_due_date_is_on_time_and_before_order_date_is_not_measured(
    spark, peruvian
):
    base_line = {"order_date": BASE_DATE, "due_date": BASE_DATE + timedelta(4)}
    lines = [
        base_line | {"ship_date": BASE_DATE + timedelta(days)} for days in (-1, 0, 4, 5)
    ]
    actual = markets.shipping_times(
        sales(
            spark,
            *lines,
            base_line,
            {"order_date": BASE_DATE, "ship_date": BASE_DATE},
            {},
        ),
        peruvian,
    )
    assert actual.collect() == [("Peru", date(2013, 1, 1), 6, 3, 3.0, 5, 1, 1 / 3)]


def test_cube_counts_distinct_orders_and_distinguishes_nulls_from_subtotals(spark):
    sales_df = sales(
        spark,
        {},
        {"product_key": None},
        {"order_number": None, "customer_id": None, "sales_amount": None},
    )
    sales_df = sales_df.withColumns(
        {
            "year": F.lit(2013),
            "country": F.lit("Peru"),
            "category": F.col("product_key"),
        }
    )
    cube = dashboard.filter_cube(sales_df).collect()
    assert len(cube) == 12
    assert {row[2:] for row in cube if not row.by_year and row.by_country} == {
        (False, None, "Peru", None, 3, 2.0, 1, 1),
        (True, None, "Peru", None, 1, 1.0, 1, 1),
        (True, None, "Peru", "P1", 2, 1.0, 1, 1),
    }


def test_category_affinity_compares_segment_share_to_overall_share(spark):
    purchases = [(1, "P1", 30.0), (1, "P2", 10.0), (2, "P1", 20.0), (2, "P2", 40.0)]
    sales_df = sales(
        spark,
        *[
            dict(zip(("customer_id", "product_key", "sales_amount"), line))
            for line in purchases
        ],
    )
    customer_rows = [(1, "Peru", date(1995, 1, 1)), (2, "Peru", date(1995, 1, 2))]
    customers_df = frame(
        spark, customer_rows, "customer_id bigint, country string, birth_date date"
    )
    products_df = frame(
        spark, [("P1", "Tents")], "product_number string, category string"
    )
    actual = dashboard.category_affinity(
        sales_df, customers_df, products_df, date(2025, 1, 1)
    ).filter("age_band = '30-34'")
    assert to_multiset(actual.drop("age_band", "country")) == Counter(
        [("Tents", 1, 30.0, 0.75, 1.5), (None, 1, 10.0, 0.25, 0.5)]
    )


def test_report_revenue_reconciles_with_summary_for_dashboard_years(spark, awkward_dir):
    revenue_by_period = dict(
        jobs.sales_summary(spark, awkward_dir).select("period", "revenue").collect()
    )
    years = {"first_year": 2010, "last_year": 2014}
    assert revenue_by_period["2010-2014"] < 0.9 * revenue_by_period["all"]
    for report in (
        jobs.top_markets(spark, awkward_dir, count=99, **years),
        jobs.spend_per_customer(spark, awkward_dir, **years),
        jobs.age_segments(spark, awkward_dir, **years),
        jobs.category_sales(spark, awkward_dir, **years).filter("level = 'category'"),
        jobs.age_country_category_sales(spark, awkward_dir),
    ):
        assert sum(row.revenue for row in report.collect()) == pytest.approx(
            revenue_by_period["2010-2014"]
        )


def test_reconciliation_rejects_panel_with_mismatched_total(spark):
    rows = [("total", 10.0), ("month", 4.0), ("month", 6.0), ("country", 9.99)]
    panels_df = frame(spark, rows, "panel string, revenue double")
    with pytest.raises(ValidationError) as exc_info:
        panels.reconcile_panels(panels_df)
    assert exc_info.value.problems == 1

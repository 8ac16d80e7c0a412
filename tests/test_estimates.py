"""Test that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.reports import jobs
from tallyhouse.sqlspec import expand_includes
from tests.compare import query, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_amount_quantiles_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT category, year(order_date), list(sales_amount ORDER BY sales_amount)
        FROM {lines_with_product} WHERE sales_amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2]
        for row in to_tuples(query(data_dir, expand_includes(exact_sql)))
    }
    rows = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for category, year, line_count, *estimates in rows:
        amounts = amounts_by_group[category, year]
        assert line_count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * line_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * line_count
                <= max_rank + tolerance
            )


def test_dominant_keys_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT 'customer', sls_cust_id::VARCHAR, count(*) FROM crm_sales_details GROUP BY ALL
        UNION ALL SELECT 'product', sls_prd_key, count(*) FROM crm_sales_details GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in to_tuples(query(data_dir, exact_sql))}
    total_lines = sum(exact_counts.values()) / 2
    approx_counts = {
        (key_type, key): count
        for key_type, key, count in jobs.approx_dominant_keys(spark, data_dir).collect()
    }

    def get_frequent_keys(min_share):
        return {
            key
            for key, count in exact_counts.items()
            if key[1] is not None and count >= min_share * total_lines
        }

    assert get_frequent_keys(0.005) <= approx_counts.keys() <= get_frequent_keys(0.004)
    assert all(
        abs(count - exact_counts[key]) <= 0.001 * total_lines
        for key, count in approx_counts.items()
    )

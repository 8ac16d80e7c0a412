-- Buyers and revenue per five years of age on 2025-01-01.
WITH aged AS (
    SELECT *, (20250101 - strftime(birth_date, '%Y%m%d')::INT) // 50000 * 5 AS youngest FROM {lines_with_customer}
),
bands AS (
    SELECT
        youngest || '-' || (youngest + 4) AS age_band,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(sales_amount), 0) AS revenue
    FROM aged
    GROUP BY youngest
)
SELECT
    *,
    customers / nullif(sum(customers) OVER (), 0) AS customer_share,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM bands

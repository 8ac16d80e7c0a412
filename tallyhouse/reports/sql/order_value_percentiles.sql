-- Exact percentiles of order values per country, picked from the sorted list.
WITH placed AS (
    SELECT country, coalesce(sum(sales_amount), 0) AS value
    FROM {lines_with_customer}
    WHERE order_number IS NOT NULL
    GROUP BY order_number, customer_id, country
),
listed AS (
    SELECT country, count(*) AS orders, avg(value) AS mean_value, list(value ORDER BY value) AS rising
    FROM placed
    GROUP BY country
)
SELECT
    country, orders, mean_value,
    rising[ceil(25 * orders / 100)::BIGINT] AS p25,
    rising[ceil(50 * orders / 100)::BIGINT] AS p50,
    rising[ceil(75 * orders / 100)::BIGINT] AS p75,
    rising[ceil(99 * orders / 100)::BIGINT] AS p99
FROM listed

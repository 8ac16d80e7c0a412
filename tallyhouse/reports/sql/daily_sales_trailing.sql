-- Each country's daily revenue with sums over earlier days.
WITH daily AS (
    SELECT country, order_date, coalesce(sum(sales_amount), 0) AS revenue
    FROM {lines_with_customer}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.country, d.order_date, d.revenue,
    sum(e.revenue) FILTER (d.order_date - e.order_date < 7) AS revenue_7d,
    sum(e.revenue) FILTER (d.order_date - e.order_date < 28) AS revenue_28d,
    sum(e.revenue) FILTER (year(d.order_date) = year(e.order_date)) AS revenue_ytd,
    coalesce(sum(e.revenue) FILTER (d.order_date - e.order_date = 364), 0) AS revenue_year_ago
FROM daily d
JOIN daily e ON d.country IS NOT DISTINCT FROM e.country AND d.order_date - e.order_date BETWEEN 0 AND 366
GROUP BY d.country, d.order_date, d.revenue

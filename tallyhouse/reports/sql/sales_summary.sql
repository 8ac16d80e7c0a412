-- Headline figures for the dashboard's years and for all lines.
SELECT
    period,
    coalesce(sum(sales_amount), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_id) AS customers,
    revenue / nullif(customers, 0) AS revenue_per_customer
FROM (VALUES ('2010-2014'), ('all')) periods(period)
LEFT JOIN {silver_sales} ON period = 'all' OR year(order_date) BETWEEN 2010 AND 2014
GROUP BY period

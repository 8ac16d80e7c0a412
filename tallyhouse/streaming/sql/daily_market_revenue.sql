-- The totals that the daily revenue stream holds once it has seen every line.
SELECT
    order_date, country, count(*) AS lines,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0) AS revenue
FROM {lines_with_customer}
GROUP BY ALL

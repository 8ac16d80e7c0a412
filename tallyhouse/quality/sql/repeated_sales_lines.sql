-- The raw sales lines that occur more than once.
SELECT COLUMNS('^sls_'), count(*) AS copies, coalesce((count(*) - 1) * max(sales_amount), 0) AS excess_revenue
FROM {sales_before_and_after}
GROUP BY ALL
HAVING count(*) > 1

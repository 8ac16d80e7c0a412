-- The dashboard's measures for every subset of its three filters.
SELECT
    grouping(year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
    year, country, category, count(*) AS lines,
    coalesce(sum(sales_amount), 0) AS revenue,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_id) AS customers
FROM {sales_star}
GROUP BY CUBE (year, country, category)
HAVING count(*) > 0

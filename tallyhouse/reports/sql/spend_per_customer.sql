-- Revenue, buyers and revenue per buyer in each country.
SELECT
    country,
    coalesce(sum(sales_amount), 0) AS revenue,
    count(DISTINCT customer_id) AS customers,
    revenue / nullif(customers, 0) AS spend_per_customer
FROM {lines_with_customer}
GROUP BY country

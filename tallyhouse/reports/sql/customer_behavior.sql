-- Each buyer's totals and demographics.
SELECT
    customer_id, gender, marital_status, birth_date, country,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT product_key) AS products,
    coalesce(sum(sales_amount), 0) AS revenue,
    revenue / nullif(orders, 0) AS revenue_per_order,
    min(order_date) AS first_order,
    max(order_date) AS last_order
FROM {lines_with_customer}
GROUP BY customer_id, gender, marital_status, birth_date, country

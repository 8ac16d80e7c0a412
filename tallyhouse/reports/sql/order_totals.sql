-- One row per order number.
SELECT
    order_number,
    min(sales.customer_id) AS customer_id,
    min(sales.order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    count(*) AS lines,
    count(DISTINCT product_key) AS products,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS revenue,
    count(DISTINCT sales.customer_id) <= 1 AND count(DISTINCT sales.order_date) <= 1 AS consistent
FROM {silver_sales} sales
WHERE order_number IS NOT NULL
GROUP BY order_number

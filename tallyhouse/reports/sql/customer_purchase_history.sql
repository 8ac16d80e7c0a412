-- Each customer's orders in sequence.
WITH placed AS (
    SELECT customer_id, order_number, min(order_date) AS order_date, coalesce(sum(sales_amount), 0) AS revenue
    FROM {silver_sales} sales
    WHERE customer_id IS NOT NULL AND order_number IS NOT NULL AND sales.order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER history AS order_seq,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    sum(revenue) OVER history AS running_revenue
FROM placed
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_number)

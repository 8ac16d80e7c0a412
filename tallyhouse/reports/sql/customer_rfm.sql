-- Each buyer's quintile by last order, number of orders and revenue.
WITH buyers AS (
    SELECT
        customer_id, max(order_date) AS last_order, count(DISTINCT order_number) AS orders,
        coalesce(sum(sales_amount), 0) AS revenue
    FROM {silver_sales}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(revenue, 2)) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers

-- Distinct buyers on each day with sales, and in the 30 and 365 days up to it.
WITH visits AS (
    SELECT customer_id, order_date AS day, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first
    FROM {silver_sales}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_date
)
SELECT
    order_date,
    count(*) FILTER (day = order_date) AS buyers,
    count(*) FILTER (day = order_date AND is_first) AS new_buyers,
    count(DISTINCT customer_id) FILTER (order_date - day < 30) AS active_30d,
    count(DISTINCT customer_id) AS active_365d
FROM (SELECT DISTINCT day AS order_date FROM visits) JOIN visits ON day BETWEEN order_date - 364 AND order_date
GROUP BY order_date

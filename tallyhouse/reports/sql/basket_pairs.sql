-- The pairs of products that share at least three orders.
WITH contents AS (
    SELECT order_number, product_key, count(*) OVER (PARTITION BY product_key) AS alone
    FROM {silver_sales}
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    GROUP BY order_number, product_key
),
pairs AS (
    SELECT
        a.product_key AS product_a, b.product_key AS product_b, count(*) AS baskets,
        a.alone AS baskets_a, b.alone AS baskets_b
    FROM contents a JOIN contents b USING (order_number)
    WHERE a.product_key < b.product_key
    GROUP BY ALL
)
SELECT
    *,
    baskets / baskets_a AS confidence,
    baskets * (SELECT count(DISTINCT order_number) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE baskets >= 3

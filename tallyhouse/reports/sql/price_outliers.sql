-- The lines priced above twice or below half their product's median.
SELECT
    order_number, product_key, order_date, unit_price,
    median(unit_price) OVER (PARTITION BY product_key) AS median_price
FROM {silver_sales}
WHERE product_key IS NOT NULL AND unit_price > 0
QUALIFY unit_price NOT BETWEEN median_price / 2 AND median_price * 2

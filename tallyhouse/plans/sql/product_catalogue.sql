-- Of the current products that share a number, the one with the highest id.
SELECT * EXCLUDE (product_key)
FROM {gold_dim_products}
QUALIFY product_id = max(product_id) OVER (PARTITION BY product_number)

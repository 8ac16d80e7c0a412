-- The foreign keys that point to nothing.
WITH sales AS {silver_sales}, customers AS {silver_customers}, products AS {gold_dim_products},
orphans(relation, key_value) AS (
    SELECT 'sales_customer', customer_id::VARCHAR FROM sales ANTI JOIN customers ON customer_id = id
    UNION ALL
    SELECT 'sales_product', sales.product_key FROM sales ANTI JOIN products ON sales.product_key = product_number
    UNION ALL
    SELECT 'product_category', category_id FROM products ANTI JOIN {silver_categories} ON category_id = id
    UNION ALL
    SELECT 'customer_demographics', customer_key FROM customers ANTI JOIN {silver_demographics} ON customer_key = cid
    UNION ALL
    SELECT 'customer_location', customer_key FROM customers ANTI JOIN {silver_locations} ON customer_key = cid
)
SELECT relation, key_value, count(*) AS orphan_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL

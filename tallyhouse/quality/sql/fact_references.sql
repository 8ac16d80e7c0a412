-- Each of the five keys of each fact row.
SELECT
    unnest(['product_key', 'customer_key', 'key_order_date', 'key_ship_date', 'key_due_date']) AS column_name,
    unnest(['product', 'customer', 'date', 'date', 'date']) AS dimension,
    unnest([product_key::VARCHAR, customer_key, key_order_date, key_ship_date, key_due_date]) AS key
FROM {gold_fact_sales}

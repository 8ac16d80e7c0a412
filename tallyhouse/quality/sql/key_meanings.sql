-- Each key of each dimension, how many rows have it, and the set of things that it stands for.
SELECT dimension, key, count(*) AS matches, list_sort(list(DISTINCT meaning)) AS meaning
FROM (
    SELECT 'product' AS dimension, product_key::VARCHAR AS key, product_number AS meaning FROM {gold_dim_products}
    UNION ALL SELECT 'customer', customer_key, customer_id::VARCHAR FROM {gold_dim_customers}
    UNION ALL SELECT 'date', date_key, date_value::VARCHAR FROM {gold_dim_dates}
)
GROUP BY dimension, key

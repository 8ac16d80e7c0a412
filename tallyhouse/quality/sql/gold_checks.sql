-- The failures of the 11 checks on the star schema.
WITH customers AS {gold_dim_customers}, products AS {gold_dim_products}, dates AS {gold_dim_dates},
null_counts AS (
    SELECT 'gold_dim_customers' AS model, count(*) - count(COLUMNS(['customer_id', 'customer_key'])) FROM customers
    UNION ALL BY NAME
    SELECT 'gold_dim_products' AS model, count(*) - count(COLUMNS(['product_id', 'product_number'])) FROM products
    UNION ALL BY NAME
    SELECT 'gold_dim_dates' AS model, count(*) - count(COLUMNS(['date_key', 'date_value'])) FROM dates
    UNION ALL BY NAME
    SELECT 'gold_fact_sales' AS model, count(*) - count(order_number) AS order_number FROM {gold_fact_sales}
),
results(model, column_name, check_name, failures) AS (
    SELECT model, name, 'not_null', value FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT 'gold_dim_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'gold_dim_products', 'product_id', 'unique', count(*)
    FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'gold_dim_dates', 'date_key', 'unique', count(*)
    FROM (SELECT date_key FROM dates GROUP BY date_key HAVING count(date_key) > 1)
    UNION ALL SELECT 'gold_dim_dates', 'date_value', 'unique', count(*)
    FROM (SELECT date_value FROM dates GROUP BY date_value HAVING count(date_value) > 1)
)
SELECT *, failures = 0 AS passed FROM results

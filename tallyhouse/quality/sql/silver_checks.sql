-- The failures of the 31 checks on the cleaned tables.
WITH customers AS {silver_customers}, products AS {silver_products},
demographics AS {silver_demographics}, locations AS {silver_locations},
null_counts AS (
    SELECT 'silver_customers' AS model, count(*) - count(COLUMNS(* EXCLUDE (cst_create_date))) FROM customers
    UNION ALL BY NAME
    SELECT 'silver_products' AS model, count(*) - count(COLUMNS(* EXCLUDE (prd_key_id, end_date))) FROM products
    UNION ALL BY NAME
    SELECT 'silver_sales' AS model, count(*) - count(COLUMNS(* EXCLUDE (order_date, ship_date, due_date)))
    FROM {silver_sales}
    UNION ALL BY NAME
    SELECT 'silver_demographics' AS model, count(*) - count(COLUMNS(['cid', 'gender'])) FROM demographics
    UNION ALL BY NAME
    SELECT 'silver_locations' AS model, count(*) - count(COLUMNS(*)) FROM locations
    UNION ALL BY NAME
    SELECT 'silver_categories' AS model, count(*) - count(id) AS id FROM {silver_categories}
),
results(model, column_name, check_name, failures) AS (
    SELECT model, name, 'not_null', value FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT 'silver_customers', 'id', 'unique', count(*)
    FROM (SELECT id FROM customers GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'silver_products', 'product_id', 'unique', count(*)
    FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'silver_demographics', 'cid', 'unique', count(*)
    FROM (SELECT cid FROM demographics GROUP BY cid HAVING count(cid) > 1)
    UNION ALL SELECT 'silver_locations', 'cid', 'unique', count(*)
    FROM (SELECT cid FROM locations GROUP BY cid HAVING count(cid) > 1)
    UNION ALL SELECT 'silver_customers', 'marital_status', 'accepted_values', count(DISTINCT marital_status)
    FROM customers WHERE marital_status NOT IN ('Single', 'Married', 'N/A')
    UNION ALL SELECT 'silver_customers', 'gender', 'accepted_values', count(DISTINCT gender)
    FROM customers WHERE gender NOT IN ('Male', 'Female', 'N/A')
    UNION ALL SELECT 'silver_demographics', 'gender', 'accepted_values', count(DISTINCT gender)
    FROM demographics WHERE gender NOT IN ('Male', 'Female', 'N/A')
    UNION ALL SELECT 'silver_products', 'product_line', 'accepted_values', count(DISTINCT product_line)
    FROM products WHERE product_line NOT IN ('Mountain', 'Road', 'Touring', 'Other Sales', 'N/A')
)
SELECT *, failures = 0 AS passed FROM results

-- The lines whose customer has another key after the load than before it.
WITH earlier AS {silver_customers},
crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers})
SELECT
    order_number, customer_id, order_date, sales_amount,
    earlier.customer_key AS old_customer_key, later.customer_key AS new_customer_key
FROM {silver_sales}
LEFT JOIN earlier ON earlier.id = customer_id
LEFT JOIN {silver_customers} later ON later.id = customer_id
WHERE earlier.customer_key IS DISTINCT FROM later.customer_key

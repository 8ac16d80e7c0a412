-- Each product's surrogate key before and after the load. Categories do not affect the keys.
WITH earlier AS {gold_dim_products},
crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products})
SELECT
    product_id,
    if(later.product_key IS NULL, earlier.product_number, later.product_number) AS product_number,
    earlier.product_key AS old_key,
    later.product_key AS new_key,
    CASE
        WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'retired'
        WHEN old_key <> new_key THEN 'shifted' ELSE 'same'
    END AS change
FROM earlier FULL JOIN {gold_dim_products} later USING (product_id)

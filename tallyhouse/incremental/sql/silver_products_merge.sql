-- The cleaned product versions rebuilt after the load, each compared with its row before it.
WITH earlier AS {silver_products},
crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products})
SELECT
    later.*,
    CASE
        WHEN earlier.product_id IS NULL THEN 'inserted'
        WHEN later IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM {silver_products} later LEFT JOIN earlier ON earlier.product_id = later.product_id

-- The cleaned customers rebuilt after the load, each compared with their row before it.
WITH earlier AS {silver_customers},
crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers})
SELECT
    later.*,
    CASE WHEN earlier.id IS NULL THEN 'inserted' WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END
        AS change
FROM {silver_customers} later LEFT JOIN earlier ON earlier.id = later.id

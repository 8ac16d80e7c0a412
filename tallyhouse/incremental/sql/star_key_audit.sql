-- The fact's keys against the dimensions: both before the load, only the dimensions after it, and both after it.
WITH
    old_fact AS {fact_references},
    old_keys AS {key_meanings},
    crm_sales_details AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_sales}),
    crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers}),
    crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products}),
    erp AS {bronze_load_erp},
    erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE table_name = 'erp_cust_az12'),
    erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE table_name = 'erp_loc_a101'),
    erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE table_name = 'erp_px_cat_g1v2'),
    facts AS (SELECT 'old' AS age, * FROM old_fact UNION ALL SELECT 'new', * FROM {fact_references}),
    keys AS (SELECT 'old' AS age, * FROM old_keys UNION ALL SELECT 'new', * FROM {key_meanings}),
    stages(stage, fact_age, dimension_age) AS (
        VALUES ('built', 'old', 'old'), ('dimensions_rebuilt', 'old', 'new'), ('fact_rebuilt', 'new', 'new')
    ),
    audits AS (
        SELECT *, unnest(['product_key', 'customer_key', 'key_order_date', 'key_ship_date', 'key_due_date']) AS name
        FROM stages
    )
SELECT
    stage, name AS column_name,
    count(f.age) AS fact_rows,
    count(f.age) FILTER (f.key IS NULL) AS null_rows,
    count(f.key) FILTER (now.key IS NULL) AS orphan_rows,
    count(*) FILTER (now.matches > 1) AS ambiguous_rows,
    count(now.key) FILTER (now.meaning IS DISTINCT FROM built.meaning) AS moved_rows,
    orphan_rows = 0 AND moved_rows = 0 AS passed
FROM audits
LEFT JOIN facts f ON f.age = fact_age AND f.column_name = name
LEFT JOIN keys now ON now.age = dimension_age AND now.dimension = f.dimension AND now.key = f.key
LEFT JOIN keys built ON built.age = fact_age AND built.dimension = f.dimension AND built.key = f.key
GROUP BY stage, name

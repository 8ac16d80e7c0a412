-- The size of every table after the load and the rebuild.
WITH
    crm_sales_details AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_sales}),
    crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers}),
    crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products}),
    erp AS {bronze_load_erp},
    erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE table_name = 'erp_cust_az12'),
    erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE table_name = 'erp_loc_a101'),
    erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE table_name = 'erp_px_cat_g1v2')
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS row_count FROM crm_sales_details
UNION ALL SELECT 'bronze', 'crm_cust_info', count(*) FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'silver_customers', count(*) FROM {silver_customers}
UNION ALL SELECT 'silver', 'silver_products', count(*) FROM {silver_products}
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM {silver_sales}
UNION ALL SELECT 'silver', 'silver_demographics', count(*) FROM {silver_demographics}
UNION ALL SELECT 'silver', 'silver_locations', count(*) FROM {silver_locations}
UNION ALL SELECT 'silver', 'silver_categories', count(*) FROM {silver_categories}
UNION ALL SELECT 'gold', 'gold_dim_customers', count(*) FROM {gold_dim_customers}
UNION ALL SELECT 'gold', 'gold_dim_products', count(*) FROM {gold_dim_products}
UNION ALL SELECT 'gold', 'gold_dim_dates', count(*) FROM {gold_dim_dates}
UNION ALL SELECT 'gold', 'gold_fact_sales', count(*) FROM {gold_fact_sales}

-- The sales fact over the raw tables as they are after the load.
WITH
    crm_sales_details AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_sales}),
    crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers}),
    crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products}),
    erp AS {bronze_load_erp},
    erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE table_name = 'erp_cust_az12'),
    erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE table_name = 'erp_loc_a101'),
    erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE table_name = 'erp_px_cat_g1v2')
SELECT * FROM {gold_fact_sales}

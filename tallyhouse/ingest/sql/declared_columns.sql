-- The columns of the six raw tables, with their types and the longest text they take.
SELECT
    table_name AS target_table, column_name, data_type,
    CASE column_name WHEN 'gen' THEN 12 WHEN 'maintenance' THEN 10 ELSE 50 END AS text_limit
FROM information_schema.columns
WHERE table_name IN (
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
)

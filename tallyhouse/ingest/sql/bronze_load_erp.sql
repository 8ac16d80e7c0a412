-- The three raw ERP tables after the load, stacked.
SELECT
    target_table AS table_name, record['cid'] AS cid, record['bdate']::DATE AS bdate, record['gen'] AS gen,
    record['cntry'] AS cntry, record['id'] AS id, record['cat'] AS cat, record['subcat'] AS subcat,
    record['maintenance'] AS maintenance, file_name AS source_file
FROM {loaded_records}
WHERE starts_with(target_table, 'erp_')
UNION ALL BY NAME SELECT 'erp_cust_az12' AS table_name, * FROM erp_cust_az12
UNION ALL BY NAME SELECT 'erp_loc_a101' AS table_name, * FROM erp_loc_a101
UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS table_name, * FROM erp_px_cat_g1v2

-- The values that occur more than once in a column that should be unique.
WITH keys(source, key_value) AS (
    SELECT 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', cid FROM {conformed_demographics}
    UNION ALL SELECT 'erp_loc_a101', cid FROM {conformed_locations}
    UNION ALL SELECT 'erp_px_cat_g1v2', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'gold_dim_customers', customer_key FROM {gold_dim_customers}
    UNION ALL SELECT 'gold_dim_products', product_number FROM {gold_dim_products}
)
SELECT source, key_value, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(key_value) > 1

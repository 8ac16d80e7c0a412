-- Each waiting file with its name, its length and the table that its name points to.
WITH files AS (
    SELECT file_path, split_part(file_path, '/', -1) AS file_name, count(*) AS lines FROM extract_lines GROUP BY ALL
)
SELECT files.*, target_table
FROM files
LEFT JOIN (
    VALUES
    ('cust_info', 'crm_cust_info'), ('prd_info', 'crm_prd_info'), ('sales_details', 'crm_sales_details'),
    ('CUST_AZ12', 'erp_cust_az12'), ('LOC_A101', 'erp_loc_a101'), ('PX_CAT_G1V2', 'erp_px_cat_g1v2')
) routes(beginning, target_table) ON starts_with(file_name, beginning) AND ends_with(file_name, '.csv')

-- The raw codes that are not on their column's list.
WITH codes(column_name, raw_value, accepted) AS (
    SELECT 'cst_marital_status', cst_marital_status, ['S', 'M'] FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr, ['F', 'M'] FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line, ['M', 'R', 'T', 'S'] FROM crm_prd_info
    UNION ALL SELECT 'gen', gen, ['F', 'M', 'FEMALE', 'MALE'] FROM erp_cust_az12
)
SELECT column_name, raw_value, count(*) AS occurrences
FROM codes
WHERE NOT list_contains(accepted, upper(trim(raw_value, ' ')))
GROUP BY ALL

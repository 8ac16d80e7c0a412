-- Nulls, distinct values, padding and length of every raw column. Adding 0 makes -0 and 0 one value.
WITH cells AS (
    SELECT 'crm_cust_info' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'crm_prd_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (prd_cost + 0.0 AS prd_cost) FROM crm_prd_info))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'crm_sales_details', *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (sls_sales + 0.0 AS sls_sales, sls_price + 0.0 AS sls_price) FROM crm_sales_details)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'erp_cust_az12', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'erp_loc_a101', * FROM erp_loc_a101 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM erp_px_cat_g1v2 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT
    declared.target_table AS table_name,
    declared.column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS "nulls",
    count(DISTINCT cell) AS distinct_values,
    if(data_type = 'VARCHAR', count(*) FILTER (cell <> trim(cell, ' ')), NULL) AS padded,
    if(data_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length
FROM {declared_columns} declared
LEFT JOIN cells ON cells.target_table = declared.target_table AND cells.column_name = declared.column_name
GROUP BY declared.target_table, declared.column_name, data_type

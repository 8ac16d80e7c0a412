-- The sales lines that a load appends, typed, with where and when they arrived.
SELECT
    record['sls_ord_num'] AS sls_ord_num,
    record['sls_prd_key'] AS sls_prd_key,
    record['sls_cust_id']::BIGINT AS sls_cust_id,
    record['sls_order_dt']::INT AS sls_order_dt,
    record['sls_ship_dt']::INT AS sls_ship_dt,
    record['sls_due_dt']::INT AS sls_due_dt,
    record['sls_sales']::DOUBLE AS sls_sales,
    record['sls_quantity']::INT AS sls_quantity,
    record['sls_price']::DOUBLE AS sls_price,
    file_name, arrived_at
FROM {loaded_records} JOIN extract_lines USING (file_path, line_no)
WHERE target_table = 'crm_sales_details'

-- The raw customer table after the load.
SELECT *, NULL::VARCHAR AS source_file FROM crm_cust_info
UNION ALL
SELECT
    record['cst_id']::BIGINT, record['cst_key'], record['cst_firstname'], record['cst_lastname'],
    record['cst_marital_status'], record['cst_gndr'], record['cst_create_date']::DATE, file_name
FROM {loaded_records}
WHERE target_table = 'crm_cust_info'

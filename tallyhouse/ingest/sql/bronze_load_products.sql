-- The raw product table after the load.
SELECT *, NULL::VARCHAR AS source_file FROM crm_prd_info
UNION ALL
SELECT
    record['prd_id']::BIGINT, record['prd_key'], record['prd_nm'], record['prd_cost']::DOUBLE, record['prd_line'],
    trim(record['prd_start_dt'])::TIMESTAMP, trim(record['prd_end_dt'])::TIMESTAMP, file_name
FROM {loaded_records}
WHERE target_table = 'crm_prd_info'

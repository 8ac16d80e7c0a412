-- The raw sales table after the load.
SELECT *, NULL::VARCHAR AS source_file FROM crm_sales_details
UNION ALL
SELECT * EXCLUDE (arrived_at) FROM {loaded_sales}

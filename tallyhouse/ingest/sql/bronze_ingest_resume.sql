-- The ledger after the load, with the rows that each name brought.
SELECT DISTINCT file_name, false AS is_new, 0::BIGINT AS bronze_rows FROM processed_files
UNION ALL
SELECT file_name, true, rows_loaded FROM {bronze_ingest} WHERE status = 'loaded'

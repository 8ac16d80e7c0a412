-- Each waiting file's target, whether the ledger has its name, and which delivery of that name it is.
SELECT
    file_path, file_name, target_table,
    file_name IN (SELECT file_name FROM processed_files) AS in_ledger,
    row_number() OVER (PARTITION BY file_name ORDER BY file_path)::INT AS delivery,
    lines
FROM {routed_files}

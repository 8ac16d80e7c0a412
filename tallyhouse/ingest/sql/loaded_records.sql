-- Each record that a load appends, as a map from column name to text.
SELECT
    target_table, file_path, file_name, line_no,
    map_from_entries(list((column_name, field_value))) AS record
FROM {bronze_ingest} JOIN {extract_records} USING (file_path)
WHERE status = 'loaded'
GROUP BY ALL

-- Each record's field under each header position, with missing-value tokens as nulls.
SELECT
    file_path, line_no, position, column_name,
    CASE WHEN fields[position] NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN fields[position] END AS field_value
FROM {split_lines} JOIN {header_columns} USING (file_path)
WHERE NOT is_header

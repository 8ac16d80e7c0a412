-- Why a routed file cannot load: for its header, or else for each faulty record.
WITH files AS (SELECT file_path, target_table FROM {routed_files} WHERE target_table IS NOT NULL),
declared AS {declared_columns},
headers AS (
    SELECT
        file_path, target_table, header_line, width,
        count(DISTINCT column_name) FILTER (data_type IS NOT NULL) = width AS is_usable
    FROM files JOIN {header_columns} USING (file_path) LEFT JOIN declared USING (target_table, column_name)
    GROUP BY file_path, target_table, header_line, width
),
judged AS (
    SELECT
        file_path, line_no, width,
        bool_or(NOT CASE data_type
            WHEN 'BIGINT' THEN is_bigint WHEN 'INTEGER' THEN is_int WHEN 'DOUBLE' THEN is_double
            WHEN 'DATE' THEN is_date WHEN 'TIMESTAMP' THEN is_timestamp
        END) AS has_bad_value,
        bool_or(data_type = 'VARCHAR' AND length(field_value) > text_limit) AS is_too_long
    FROM headers JOIN {field_spellings} USING (file_path) JOIN declared USING (target_table, column_name)
    WHERE is_usable
    GROUP BY ALL
)
SELECT file_path, NULL::BIGINT AS line_no, 'no_header' AS reason FROM files ANTI JOIN headers USING (file_path)
UNION ALL
SELECT file_path, header_line, 'bad_header' FROM headers WHERE NOT is_usable
UNION ALL
SELECT
    file_path, line_no,
    CASE
        WHEN len(fields) > width THEN 'extra_fields'
        WHEN has_bad_value THEN 'bad_value'
        WHEN is_too_long THEN 'too_long'
    END AS reason
FROM judged JOIN {split_lines} USING (file_path, line_no)
WHERE reason IS NOT NULL

-- The narrowest type that all values of a column have.
SELECT
    file_path, position, column_name,
    CASE
        WHEN count(line_no) = 0 THEN 'string'
        WHEN bool_and(coalesce(is_bigint, false)) THEN 'bigint'
        WHEN bool_and(coalesce(is_double, true)) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS records,
    count(line_no) - count(field_value) AS "nulls"
FROM {header_columns} LEFT JOIN {field_spellings} USING (file_path, position, column_name)
GROUP BY file_path, position, column_name

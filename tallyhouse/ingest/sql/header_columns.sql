-- The lower-cased name at each position of each header.
SELECT
    file_path, line_no AS header_line, len(fields) AS width,
    generate_subscripts(fields, 1)::INT AS position, lower(unnest(fields)) AS column_name
FROM {split_lines}
WHERE is_header

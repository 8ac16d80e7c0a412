-- The lines of CSV files that are not blank, as lists of unquoted fields.
WITH contents AS (
    SELECT file_path, line_no, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS content
    FROM extract_lines
    WHERE ends_with(file_path, '.csv')
)
SELECT
    file_path, line_no,
    line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM contents
WHERE trim(content, ' ') <> ''

-- What a load does with each waiting file.
WITH files AS (
    SELECT *, file_path NOT IN (SELECT file_path FROM {extract_faults}) AS is_sound FROM {extract_routing}
),
decided AS (
    SELECT
        file_path, file_name, target_table,
        CASE
            WHEN target_table IS NULL THEN 'ignored'
            WHEN in_ledger OR bool_or(is_sound) OVER earlier THEN 'skipped'
            WHEN is_sound THEN 'loaded'
            ELSE 'failed'
        END AS status
    FROM files
    WINDOW earlier AS (PARTITION BY file_name ORDER BY file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
sizes AS (SELECT file_path, count(*) - 1 AS records FROM {split_lines} GROUP BY ALL)
SELECT decided.*, if(status = 'loaded', records, 0) AS rows_loaded FROM decided LEFT JOIN sizes USING (file_path)

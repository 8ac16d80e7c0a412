-- Each skipped file against the loaded file of its name, as bags of typed records.
WITH files AS {bronze_ingest},
records AS (
    SELECT
        file_path,
        string_agg(to_json([column_name, value]) ORDER BY column_name) FILTER (value IS NOT NULL) AS record
    FROM (
        SELECT
            file_path, line_no, column_name,
            CASE data_type
                WHEN 'VARCHAR' THEN field_value
                WHEN 'DOUBLE' THEN regexp_replace(try_cast(field_value AS DOUBLE)::VARCHAR, '^-0.0$', '0.0')
                WHEN 'DATE' THEN try_cast(field_value AS DATE)::VARCHAR
                WHEN 'TIMESTAMP' THEN try_cast(trim(field_value) AS TIMESTAMP)::VARCHAR
                ELSE try_cast(field_value AS BIGINT)::VARCHAR
            END AS value
        FROM files JOIN {extract_records} USING (file_path) JOIN {declared_columns} USING (target_table, column_name)
    )
    GROUP BY file_path, line_no
),
resent AS (
    SELECT
        skipped.file_path, loaded.file_path AS loaded_path,
        skipped.file_path IN (SELECT file_path FROM {extract_faults}) AS is_faulty
    FROM files skipped LEFT JOIN files loaded ON loaded.file_name = skipped.file_name AND loaded.status = 'loaded'
    WHERE skipped.status = 'skipped'
),
balances AS (
    SELECT resent.file_path, sum(if(records.file_path = loaded_path, -1, 1)) AS surplus
    FROM resent JOIN records ON records.file_path IN (resent.file_path, loaded_path)
    GROUP BY resent.file_path, record
),
counted AS (
    SELECT
        file_path, loaded_path, is_faulty,
        if(is_faulty OR loaded_path IS NULL, NULL, sum(greatest(surplus, 0)))::BIGINT AS extra_records,
        if(is_faulty OR loaded_path IS NULL, NULL, sum(greatest(-surplus, 0)))::BIGINT AS missing_records
    FROM resent LEFT JOIN balances USING (file_path)
    GROUP BY file_path, loaded_path, is_faulty
)
SELECT
    file_path, loaded_path,
    CASE
        WHEN is_faulty THEN 'faulty' WHEN loaded_path IS NULL THEN 'unknown'
        WHEN extra_records + missing_records = 0 THEN 'same' WHEN extra_records = 0 THEN 'partial' ELSE 'changed'
    END AS verdict,
    extra_records, missing_records
FROM counted

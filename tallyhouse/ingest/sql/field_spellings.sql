-- Each field with the types as which it is well written; null for a null field.
SELECT
    *,
    trim(field_value, ' ') AS bare,
    regexp_full_match(bare, '[+-]?[0-9]+') AND (bare IS NULL OR try_cast(bare AS BIGINT) IS NOT NULL) AS is_bigint,
    is_bigint AND (bare IS NULL OR try_cast(bare AS INT) IS NOT NULL) AS is_int,
    regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
    regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
        AND bare >= '0001' AND (bare IS NULL OR try_cast(bare[1:10] AS DATE) IS NOT NULL) AS is_timestamp,
    is_timestamp AND length(bare) = 10 AS is_date
FROM {extract_records}

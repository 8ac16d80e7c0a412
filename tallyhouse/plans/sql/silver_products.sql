-- One row per product version, valid until the day before the next version of its key starts.
WITH versions AS (
    SELECT DISTINCT ON (prd_id) *, prd_start_dt::DATE AS first_day
    FROM crm_prd_info
    WHERE prd_id IS NOT NULL
    ORDER BY prd_id, prd_start_dt DESC NULLS FIRST, prd_key, prd_nm, prd_cost, prd_line, prd_end_dt
)
SELECT
    prd_id AS product_id,
    replace(prd_key[1:5], '-', '_') AS category_id,
    prd_key[7:] AS prd_key_id,
    prd_nm AS product_name,
    if(isfinite(prd_cost), prd_cost, 0) AS product_cost,
    coalesce(lines.name, 'N/A') AS product_line,
    first_day AS start_date,
    lead(first_day) OVER history - 1 AS end_date
FROM versions
LEFT JOIN (VALUES ('M', 'Mountain'), ('R', 'Road'), ('T', 'Touring'), ('S', 'Other Sales')) lines(code, name)
    ON lines.code = upper(trim(prd_line, ' '))
WINDOW history AS (PARTITION BY prd_key ORDER BY prd_start_dt NULLS LAST, prd_id)

-- Versions without a start, without a day, or with a day in common with others of their number.
WITH versions AS (SELECT *, coalesce(end_date, DATE 'infinity') AS last_day FROM {silver_products}),
usable AS (SELECT * FROM versions WHERE start_date <= last_day AND prd_key_id <> ''),
shared AS (
    SELECT a.product_id, count(*) AS others
    FROM usable a JOIN usable b USING (prd_key_id)
    WHERE a.product_id <> b.product_id AND a.start_date <= b.last_day AND b.start_date <= a.last_day
    GROUP BY ALL
)
SELECT
    product_id, prd_key_id, start_date, end_date,
    CASE
        WHEN start_date IS NULL THEN 'no_start' WHEN end_date < start_date THEN 'empty' WHEN others > 0 THEN 'overlap'
    END AS problem,
    coalesce(others, 0) AS overlapping
FROM versions LEFT JOIN shared USING (product_id)
WHERE problem IS NOT NULL

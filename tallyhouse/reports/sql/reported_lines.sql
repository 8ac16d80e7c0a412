-- The lines of 2010 to 2014 with their buyer's age band on 2025-01-01.
SELECT
    *,
    (20250101 - strftime(birth_date, '%Y%m%d')::INT) // 50000 * 5 AS youngest,
    youngest || '-' || (youngest + 4) AS age_band
FROM {sales_star}
WHERE year BETWEEN 2010 AND 2014

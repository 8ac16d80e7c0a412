-- One row for each id whose rows agree, and all rows without an id.
SELECT *
FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
UNION ALL
SELECT * FROM erp_px_cat_g1v2 WHERE id IS NULL

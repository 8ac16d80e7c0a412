-- One row for each key whose cleaned rows agree, and all rows without a key.
WITH cleaned AS {conformed_demographics}
SELECT * FROM (SELECT DISTINCT * FROM cleaned WHERE cid IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY cid) = 1
UNION ALL
SELECT * FROM cleaned WHERE cid IS NULL

-- The smallest id that each id reaches through shared keys.
WITH RECURSIVE uses AS (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL),
links AS (
    SELECT a.cst_id AS here, b.cst_id AS there FROM uses a JOIN uses b USING (cst_key) WHERE trim(cst_key, ' ') <> ''
),
reach(customer_id, here) AS (
    SELECT cst_id, cst_id FROM uses
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
)
SELECT customer_id, min(here) AS group_id, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reach
GROUP BY customer_id

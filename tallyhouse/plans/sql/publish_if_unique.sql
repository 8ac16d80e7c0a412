-- Three offers to a table with a unique key; each leaves the last accepted one stored.
WITH offered(attempt, cst_id) AS (
    SELECT 1, cst_id FROM {latest_customer_records}
    UNION ALL SELECT 2, cst_id FROM crm_cust_info
    UNION ALL SELECT 3, cst_id FROM crm_cust_info QUALIFY count(cst_id) OVER (PARTITION BY cst_id) <= 1
),
keys AS (SELECT attempt, cst_id, count(*) AS copies FROM offered GROUP BY ALL),
attempts AS (
    SELECT
        attempt,
        coalesce(sum(copies), 0)::BIGINT AS candidate_rows,
        count(cst_id) FILTER (copies > 1) AS repeated_keys
    FROM (VALUES (1), (2), (3)) numbers(attempt) LEFT JOIN keys USING (attempt)
    GROUP BY attempt
)
SELECT
    *,
    repeated_keys = 0 AS published,
    arg_max(candidate_rows, attempt) FILTER (repeated_keys = 0) OVER (ORDER BY attempt) AS stored_rows
FROM attempts

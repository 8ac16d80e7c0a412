-- What the quality gates decide for each of the ten models.
WITH objections(model, objections) AS (
    SELECT 'silver_sales', count(*)
    FROM {sales_before_and_after}
    WHERE (sls_order_dt BETWEEN 10000000 AND 99999999 AND order_date IS NULL)
        OR (sls_ship_dt BETWEEN 10000000 AND 99999999 AND ship_date IS NULL)
        OR (sls_due_dt BETWEEN 10000000 AND 99999999 AND due_date IS NULL)
    UNION ALL
    SELECT 'silver_demographics', count(*)
    FROM (SELECT cid FROM {conformed_demographics} GROUP BY cid HAVING count(cid) > 1)
    UNION ALL
    SELECT 'silver_locations', count(*)
    FROM (SELECT cid FROM {conformed_locations} GROUP BY cid HAVING count(cid) > 1)
    UNION ALL
    SELECT 'silver_categories', count(*)
    FROM (SELECT id FROM erp_px_cat_g1v2 GROUP BY id HAVING count(id) > 1)
),
silver AS (
    SELECT
        model,
        CASE WHEN objections > 0 THEN 'refused' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END AS status,
        if(objections > 0, objections, failed_checks) AS problems,
        if(objections > 0, NULL, rows_out) AS row_count
    FROM {silver_layer_run} LEFT JOIN objections USING (model)
)
SELECT * FROM silver
UNION ALL
SELECT
    model,
    CASE WHEN blocked THEN 'blocked' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END,
    if(blocked, 0, failed_checks),
    if(blocked, NULL, row_count)
FROM (SELECT *, EXISTS (FROM silver WHERE status <> 'passed') AS blocked FROM {gold_layer_run})

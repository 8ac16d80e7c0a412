-- Rows in, out and quarantined, and checks run and failed, for each cleaned table.
WITH counts(model, rows_in, rows_out, rows_quarantined) AS (
    VALUES
    ('silver_customers', (SELECT count(*) FROM crm_cust_info), (SELECT count(*) FROM {silver_customers}), 0),
    ('silver_products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM {silver_products}), 0),
    ('silver_sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM {silver_sales}), 0),
    (
        'silver_demographics',
        (SELECT count(*) FROM erp_cust_az12),
        (SELECT count(*) FROM {silver_demographics}),
        (SELECT count(cid) FROM {conformed_demographics} ANTI JOIN {silver_demographics} USING (cid))
    ),
    (
        'silver_locations',
        (SELECT count(*) FROM erp_loc_a101),
        (SELECT count(*) FROM {silver_locations}),
        (SELECT count(cid) FROM {conformed_locations} ANTI JOIN {silver_locations} USING (cid))
    ),
    (
        'silver_categories',
        (SELECT count(*) FROM erp_px_cat_g1v2),
        (SELECT count(*) FROM {silver_categories}),
        (SELECT count(id) FROM erp_px_cat_g1v2 ANTI JOIN {silver_categories} USING (id))
    )
)
SELECT model, rows_in, rows_out, rows_quarantined, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks
FROM counts JOIN {silver_checks} USING (model)
GROUP BY ALL

-- Revenue per year, country and category before and after the load, and the three reasons for the difference.
WITH
    old_star AS {sales_star},
    crm_sales_details AS (SELECT * EXCLUDE (file_name, arrived_at) FROM {loaded_sales}),
    crm_cust_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_customers}),
    crm_prd_info AS (SELECT * EXCLUDE (source_file) FROM {bronze_load_products}),
    erp AS {bronze_load_erp},
    erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE table_name = 'erp_cust_az12'),
    erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE table_name = 'erp_loc_a101'),
    erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE table_name = 'erp_px_cat_g1v2'),
    added AS {sales_star},
    old_lines AS (
        SELECT
            year, sales_amount, s.country, s.category, c.country AS new_country, p.category AS new_category,
            if(s.country IS DISTINCT FROM c.country OR s.category IS DISTINCT FROM p.category, sales_amount, 0) AS moved
        FROM old_star s
        LEFT JOIN {gold_dim_customers} c USING (customer_id)
        LEFT JOIN {product_catalogue} p USING (product_number)
    ),
    parts(year, country, category, earlier, added, moved_in, moved_out, later) AS (
        SELECT year, country, category, sales_amount, 0, 0, moved, 0 FROM old_lines
        UNION ALL SELECT year, new_country, new_category, 0, 0, moved, 0, sales_amount FROM old_lines
        UNION ALL SELECT year, country, category, 0, sales_amount, 0, 0, sales_amount FROM added
    )
SELECT
    year, country, category, coalesce(sum(earlier), 0) AS old_revenue, coalesce(sum(added), 0) AS added_revenue,
    coalesce(sum(moved_in), 0) AS moved_in, coalesce(sum(moved_out), 0) AS moved_out,
    coalesce(sum(later), 0) AS new_revenue
FROM parts
GROUP BY ALL

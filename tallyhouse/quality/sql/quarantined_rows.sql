-- The raw ERP rows whose cleaned key is missing from silver because its rows differ.
SELECT
    source, cleaned_key, cid, bdate, gen, cntry, id, cat, subcat, maintenance,
    NULL::VARCHAR AS source_file, count(*) AS occurrences
FROM (
    FROM (SELECT 'erp_cust_az12' AS source, regexp_replace(cid, '^NAS', '') AS cleaned_key, * FROM erp_cust_az12)
    ANTI JOIN {silver_demographics} kept ON kept.cid = cleaned_key
    UNION ALL BY NAME
    FROM (SELECT 'erp_loc_a101' AS source, replace(cid, '-', '') AS cleaned_key, * FROM erp_loc_a101)
    ANTI JOIN {silver_locations} kept ON kept.cid = cleaned_key
    UNION ALL BY NAME
    FROM (SELECT 'erp_px_cat_g1v2' AS source, id AS cleaned_key, * FROM erp_px_cat_g1v2)
    ANTI JOIN {silver_categories} kept ON kept.id = cleaned_key
)
WHERE cleaned_key IS NOT NULL
GROUP BY ALL

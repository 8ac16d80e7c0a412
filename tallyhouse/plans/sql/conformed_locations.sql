-- Every ERP location row in its cleaned form, before repeated keys are resolved.
SELECT replace(cid, '-', '') AS cid, coalesce(aliases.name, cntry, 'n/a') AS cntry
FROM erp_loc_a101
LEFT JOIN (
    VALUES ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('', 'n/a')
) aliases(code, name) ON aliases.code = trim(cntry, ' ')

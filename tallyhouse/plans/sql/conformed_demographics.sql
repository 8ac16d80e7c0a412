-- Every ERP demographics row in its cleaned form, before repeated keys are resolved.
SELECT
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate BETWEEN DATE '1924-12-31' AND DATE '2025-01-01', bdate, NULL) AS bdate,
    coalesce(genders.name, 'N/A') AS gender
FROM erp_cust_az12
LEFT JOIN (VALUES ('F', 'Female'), ('FEMALE', 'Female'), ('M', 'Male'), ('MALE', 'Male')) genders(code, name)
    ON genders.code = upper(trim(gen, ' '))

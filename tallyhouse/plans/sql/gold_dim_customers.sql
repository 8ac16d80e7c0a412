-- Each cleaned customer with the ERP's values for their key.
SELECT
    id AS customer_id, customer_key, firstname AS first_name, lastname AS last_name,
    coalesce(nullif(c.gender, 'N/A'), d.gender, 'N/A') AS gender,
    marital_status, bdate AS birth_date, cntry AS country
FROM {silver_customers} c
LEFT JOIN {silver_demographics} d ON d.cid = customer_key
LEFT JOIN {silver_locations} l ON l.cid = customer_key

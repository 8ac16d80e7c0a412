-- One row per customer id, with trimmed names and spelt-out codes.
SELECT
    cst_id AS id,
    cst_key AS customer_key,
    trim(cst_firstname, ' ') AS firstname,
    trim(cst_lastname, ' ') AS lastname,
    coalesce(statuses.name, 'N/A') AS marital_status,
    coalesce(genders.name, 'N/A') AS gender,
    cst_create_date
FROM {latest_customer_records}
LEFT JOIN (VALUES ('S', 'Single'), ('M', 'Married')) statuses(code, name)
    ON statuses.code = upper(trim(cst_marital_status, ' '))
LEFT JOIN (VALUES ('F', 'Female'), ('M', 'Male')) genders(code, name)
    ON genders.code = upper(trim(cst_gndr, ' '))

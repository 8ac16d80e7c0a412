-- The raw record that stands for each customer id.
SELECT *
FROM crm_cust_info
WHERE cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)

-- Which cleaned tables know each customer key.
WITH customers AS {silver_customers}, demographics AS {silver_demographics}, locations AS {silver_locations},
keys(known) AS (SELECT customer_key FROM customers UNION SELECT cid FROM demographics UNION SELECT cid FROM locations)
SELECT
    known AS customer_key,
    (SELECT count(*) FROM customers WHERE customers.customer_key = known) AS crm_customers,
    EXISTS (FROM demographics WHERE cid = known) AS in_demographics,
    EXISTS (FROM locations WHERE cid = known) AS in_locations,
    EXISTS (
        FROM customers c JOIN demographics d ON c.customer_key = d.cid
        WHERE d.cid = known AND c.gender <> d.gender AND 'N/A' NOT IN (c.gender, d.gender)
    ) AS gender_conflict
FROM keys
WHERE known IS NOT NULL

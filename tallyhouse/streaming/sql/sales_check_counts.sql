-- The counts that the checking stream holds once it has seen every line.
SELECT column_name, (SELECT count(*) FROM crm_sales_details) AS lines_checked, failures, passed
FROM {silver_checks}
WHERE model = 'silver_sales'

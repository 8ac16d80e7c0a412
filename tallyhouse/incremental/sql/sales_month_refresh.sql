-- Monthly totals over old and newly loaded lines together.
WITH crm_sales_details AS {bronze_load_sales}
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS lines,
    count(source_file) AS lines_added,
    coalesce(sum(sales_amount), 0) AS revenue,
    count(DISTINCT sls_cust_id) AS customers
FROM {sales_before_and_after}
GROUP BY ALL

-- Newly loaded sales by month of arrival and month of order.
WITH crm_sales_details AS {loaded_sales}
SELECT
    date_trunc('month', arrived_at)::DATE AS arrival_month,
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS lines,
    coalesce(sum(sales_amount), 0) AS revenue,
    avg(arrived_at::DATE - order_date) AS mean_lag_days,
    max(arrived_at::DATE - order_date)::INT AS max_lag_days
FROM {sales_before_and_after}
GROUP BY ALL

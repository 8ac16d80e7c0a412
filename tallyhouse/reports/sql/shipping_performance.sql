-- Days to ship and late shipments per country and order month.
SELECT
    country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
    count(*) FILTER (measurable) AS measured_lines,
    avg(ship_date - order_date) FILTER (measurable) AS mean_days_to_ship,
    (max(ship_date - order_date) FILTER (measurable))::INT AS max_days_to_ship,
    count(*) FILTER (measurable AND ship_date > due_date) AS late_lines,
    late_lines / nullif(measured_lines, 0) AS late_share
FROM (SELECT *, ship_date >= order_date AND due_date IS NOT NULL AS measurable FROM {lines_with_customer})
WHERE order_date IS NOT NULL
GROUP BY country, order_month

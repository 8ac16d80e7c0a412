-- The lines that are open on each day of the date dimension.
SELECT
    date_value,
    count(order_date) AS open_lines,
    coalesce(sum(quantity), 0)::BIGINT AS open_units,
    count(*) FILTER (due_date < date_value) AS overdue_lines
FROM {gold_dim_dates} LEFT JOIN {silver_sales} ON order_date <= date_value AND date_value < ship_date
GROUP BY date_value

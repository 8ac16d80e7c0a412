-- Every day that a sales line names, with its calendar attributes.
SELECT
    date_value,
    md5(strftime(date_value, '%Y-%m-%d')) AS date_key,
    year(date_value)::INT AS year,
    month(date_value)::INT AS month,
    day(date_value)::INT AS day,
    quarter(date_value)::INT AS quarter,
    dayname(date_value) AS day_name,
    monthname(date_value) AS month_name
FROM (SELECT DISTINCT unnest([order_date, ship_date, due_date]) AS date_value FROM {silver_sales})
WHERE date_value IS NOT NULL

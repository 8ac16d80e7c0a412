-- A least-squares trend with a constant per calendar month, fitted on deviations from each month's mean.
WITH sold AS (
    SELECT country, date_diff('month', DATE '2010-01-01', order_date) AS t, sum(sales_amount) AS revenue
    FROM {lines_with_customer}
    WHERE year(order_date) BETWEEN 2010 AND 2014
    GROUP BY ALL
),
series AS (
    SELECT
        grid.country, grid.t, coalesce(revenue, 0) AS y,
        avg(grid.t) OVER same_month AS mean_t, avg(coalesce(revenue, 0)) OVER same_month AS mean_y
    FROM (SELECT country, unnest(range(60)) AS t FROM (SELECT DISTINCT country FROM sold)) grid
    LEFT JOIN sold ON sold.country IS NOT DISTINCT FROM grid.country AND sold.t = grid.t
    WINDOW same_month AS (PARTITION BY grid.country, grid.t % 12)
),
fitted AS (
    SELECT
        country, t,
        mean_y + (t + 60 - mean_t) * regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY country) AS value
    FROM series
    QUALIFY t < 12
)
SELECT country, make_date(2015, t + 1, 1) AS forecast_month, if(abs(value) <= 1e-6, 0, value) AS forecast FROM fitted

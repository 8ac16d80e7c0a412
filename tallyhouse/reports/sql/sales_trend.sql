-- Sales per year, quarter and month, beside the revenue of the period just before.
WITH periods AS (
    SELECT
        grain, months, date_trunc(grain, order_date)::DATE AS period_start,
        coalesce(sum(sales_amount), 0) AS revenue,
        count(DISTINCT order_number) AS orders,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT *, unnest(['year', 'quarter', 'month']) AS grain, unnest([12, 3, 1]) AS months FROM {silver_sales})
    GROUP BY ALL
)
SELECT p.* EXCLUDE (months), q.revenue AS prior_revenue, p.revenue / nullif(q.revenue, 0) AS growth_factor
FROM periods p LEFT JOIN periods q ON q.grain = p.grain AND q.period_start + to_months(q.months) = p.period_start

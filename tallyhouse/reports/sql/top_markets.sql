-- The five countries with the most revenue.
SELECT
    row_number() OVER (ORDER BY round(revenue, 2) DESC, country)::INT AS position,
    country, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM {spend_per_customer}
QUALIFY position <= 5

-- Buyers and revenue per age band, country and category, and how the category does there against everywhere.
WITH cells AS (
    SELECT
        age_band, country, category,
        count(DISTINCT customer_id) AS customers, coalesce(sum(sales_amount), 0) AS revenue
    FROM {reported_lines}
    GROUP BY ALL
)
SELECT
    *,
    revenue / nullif(sum(revenue) OVER (PARTITION BY age_band, country), 0) AS category_share,
    category_share / nullif(sum(revenue) OVER (PARTITION BY category) / nullif(sum(revenue) OVER (), 0), 0)
        AS category_index
FROM cells

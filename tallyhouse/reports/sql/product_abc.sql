-- Products by falling revenue, classed by the share that precedes them.
WITH products AS (
    SELECT product_key AS product_number, coalesce(sum(sales_amount), 0) AS revenue
    FROM {silver_sales}
    WHERE product_key IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *, row_number() OVER falling AS position, sum(revenue) OVER () AS overall,
        coalesce(sum(revenue) OVER (falling ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM products
    WINDOW falling AS (ORDER BY round(revenue, 2) DESC, product_number)
)
SELECT
    product_number, revenue, position, (earlier + revenue) / nullif(overall, 0) AS cumulative_share,
    CASE WHEN 5 * earlier < 4 * overall THEN 'A' WHEN 20 * earlier < 19 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

-- Sales per subcategory, per category and in total, ranked among peers.
WITH levels AS (
    SELECT
        CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS level,
        category, subcategory, count(*) AS lines,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(sales_amount), 0) AS revenue
    FROM {lines_with_product}
    GROUP BY ROLLUP (category, subcategory)
)
SELECT *, rank() OVER peers::INT AS revenue_rank
FROM levels
WINDOW peers AS (PARTITION BY level, if(level = 'subcategory', category, NULL) ORDER BY round(revenue, 2) DESC)

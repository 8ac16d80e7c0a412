-- The slope of log units on log price, on deviations from each product's means.
WITH centred AS (
    SELECT
        category, subcategory, product_id,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        min(unit_price) OVER product < max(unit_price) OVER product AS varies
    FROM {lines_with_product}
    WHERE quantity > 0 AND unit_price > 0 AND product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
),
fitted AS (
    SELECT
        category, subcategory, count(*) AS lines, count(DISTINCT product_id) AS products,
        sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS slope
    FROM centred
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-6, 0, slope) AS elasticity FROM fitted

-- The three products with the most revenue in each country and year.
WITH totals AS (
    SELECT
        country, year(order_date)::INT AS year, product_key AS product_number,
        coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {lines_with_customer}
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    country, year,
    row_number() OVER (PARTITION BY country, year ORDER BY round(revenue, 2) DESC, product_number)::INT AS position,
    product_number, revenue, units
FROM totals
QUALIFY position <= 3

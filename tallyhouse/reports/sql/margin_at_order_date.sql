-- Each line under the version that was valid on its order date.
WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {silver_sales}),
costed AS (
    SELECT *
    FROM lines LEFT JOIN {silver_products}
        ON prd_key_id = product_key AND order_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY start_date DESC, product_id DESC) = 1
)
SELECT
    product_id, product_cost, count(*) AS lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS revenue,
    revenue - units * product_cost AS margin
FROM costed
GROUP BY product_id, product_cost

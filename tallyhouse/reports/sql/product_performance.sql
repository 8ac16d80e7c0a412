-- Sales and margin at current cost, per product and per product line.
SELECT
    if(grouping(product_id) = 0, 'product', 'line') AS level,
    product_line, product_id, product_name,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0) AS revenue,
    sum(coalesce(quantity, 0) * cost) AS total_cost,
    revenue - total_cost AS margin
FROM {lines_with_product}
GROUP BY GROUPING SETS ((product_line, product_id, product_name), (product_line))

-- Frequent sets, grown one subcategory at a time from the frequent sets that are one smaller.
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_number, subcategory
    FROM {lines_with_product}
    WHERE order_number IS NOT NULL AND subcategory IS NOT NULL
),
found(order_number, names, all_baskets) AS (
    SELECT order_number, []::VARCHAR[], count(*) OVER () FROM contents GROUP BY order_number
    UNION ALL
    SELECT order_number, list_append(names, subcategory), all_baskets
    FROM found JOIN contents USING (order_number)
    WHERE len(names) = 0 OR subcategory > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, subcategory) >= greatest(all_baskets / 500, 5)
)
SELECT
    array_to_string(names, '|') AS subcategories, len(names)::INT AS set_size,
    count(*) AS baskets, count(*) / all_baskets AS support
FROM found
WHERE len(names) > 0
GROUP BY names, all_baskets

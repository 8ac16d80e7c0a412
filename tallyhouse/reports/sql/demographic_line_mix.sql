-- Revenue by product line for each country, gender and marital status.
SELECT
    country, gender, marital_status,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(sales_amount) FILTER (product_line = 'Mountain'), 0) AS mountain,
    coalesce(sum(sales_amount) FILTER (product_line = 'Road'), 0) AS road,
    coalesce(sum(sales_amount) FILTER (product_line = 'Touring'), 0) AS touring,
    coalesce(sum(sales_amount) FILTER (product_line = 'Other Sales'), 0) AS other_sales,
    coalesce(sum(sales_amount) FILTER (coalesce(product_line, 'N/A') = 'N/A'), 0) AS unassigned
FROM {sales_star}
GROUP BY ALL

-- The open-ended product versions with their category, numbered by age.
SELECT
    row_number() OVER (ORDER BY start_date, prd_key_id, product_id) AS product_key,
    product_id, prd_key_id AS product_number, product_name, category_id, cat AS category,
    subcat AS subcategory, product_line, product_cost AS cost, start_date, maintenance
FROM (SELECT * FROM {silver_products} WHERE end_date IS NULL)
LEFT JOIN {silver_categories} ON id = category_id

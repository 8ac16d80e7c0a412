-- Rows and incomplete rows, and checks run and failed, for each table of the star schema.
WITH counts(model, row_count, incomplete_rows) AS (
    SELECT 'gold_dim_customers', count(*), count(*) FILTER (birth_date IS NULL OR country IS NULL)
    FROM {gold_dim_customers}
    UNION ALL
    SELECT 'gold_dim_products', count(*), count(*) - count(category) FROM {gold_dim_products}
    UNION ALL
    SELECT 'gold_dim_dates', count(*), 0 FROM {gold_dim_dates}
    UNION ALL
    SELECT
        'gold_fact_sales',
        count(*),
        count(*) - count(product_key || customer_key || key_order_date || key_ship_date || key_due_date)
    FROM {gold_fact_sales}
)
SELECT model, row_count, incomplete_rows, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks
FROM counts JOIN {gold_checks} USING (model)
GROUP BY ALL

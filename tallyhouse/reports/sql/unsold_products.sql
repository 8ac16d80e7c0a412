-- The current products whose number is on no sales line.
SELECT product_id, product_number, product_name, category, subcategory, cost, start_date
FROM {gold_dim_products} ANTI JOIN {silver_sales} sales ON sales.product_key = product_number

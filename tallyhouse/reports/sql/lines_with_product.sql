-- Each cleaned sales line once, with its current product.
SELECT sales.*, product_id, product_name, category, subcategory, product_line, cost
FROM {silver_sales} sales LEFT JOIN {product_catalogue} ON product_number = product_key

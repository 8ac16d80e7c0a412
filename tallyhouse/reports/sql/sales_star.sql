-- Each cleaned sales line once, with customer, product and calendar attributes.
SELECT
    order_number, customer_id, product_key AS product_number, order_date,
    year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, month(order_date)::INT AS month,
    sales_amount, quantity, unit_price, country, gender, marital_status, birth_date,
    product_id, product_name, category, subcategory, product_line, cost
FROM {lines_with_customer} LEFT JOIN {product_catalogue} catalogue ON catalogue.product_number = product_key

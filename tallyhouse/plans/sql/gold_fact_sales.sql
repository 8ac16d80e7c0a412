-- Each line once per current product of its number, with the keys of all three dimensions.
WITH calendar AS {gold_dim_dates}
SELECT
    order_number, p.product_key, customer_key,
    (SELECT date_key FROM calendar WHERE date_value = order_date) AS key_order_date,
    (SELECT date_key FROM calendar WHERE date_value = ship_date) AS key_ship_date,
    (SELECT date_key FROM calendar WHERE date_value = due_date) AS key_due_date,
    sales_amount, quantity, unit_price
FROM {silver_sales} s
LEFT JOIN {gold_dim_customers} USING (customer_id)
LEFT JOIN {gold_dim_products} p ON product_number = s.product_key

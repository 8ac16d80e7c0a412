-- Each cleaned sales line once per required column that is null in it.
SELECT *
FROM (
    SELECT
        unnest([
            if(order_number IS NULL, 'order_number', NULL), if(product_key IS NULL, 'product_key', NULL),
            if(customer_id IS NULL, 'customer_id', NULL), if(sales_amount IS NULL, 'sales_amount', NULL),
            if(quantity IS NULL, 'quantity', NULL), if(unit_price IS NULL, 'unit_price', NULL)
        ]) AS column_name,
        *
    FROM {silver_sales}
)
WHERE column_name IS NOT NULL

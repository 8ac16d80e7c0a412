-- Every sales line, with parsed dates and repaired numbers.
SELECT
    sls_ord_num AS order_number, sls_prd_key AS product_key, sls_cust_id AS customer_id,
    order_date, ship_date, due_date, sales_amount, sls_quantity AS quantity, unit_price
FROM {sales_before_and_after}

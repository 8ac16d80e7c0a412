-- Each cleaned sales line with its buyer's attributes.
SELECT sales.*, country, gender, marital_status, birth_date
FROM {silver_sales} sales LEFT JOIN {gold_dim_customers} USING (customer_id)

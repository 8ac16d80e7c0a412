-- Every panel of the dashboard for 2010 to 2014.
WITH seated AS (
    SELECT
        unnest(['total', 'month', 'country', 'age_band', 'category', 'product_number']) AS panel,
        unnest([NULL, strftime(order_date, '%Y-%m'), country, age_band, category, product_number]) AS member,
        order_number, customer_id, sales_amount, quantity
    FROM {reported_lines}
    UNION ALL BY NAME SELECT 'total' AS panel
),
figures AS (
    SELECT
        panel, member, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
        count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
    FROM seated
    GROUP BY ALL
)
SELECT
    *,
    revenue / nullif(customers, 0) AS revenue_per_customer,
    revenue / nullif((SELECT revenue FROM figures WHERE panel = 'total'), 0) AS revenue_share,
    customers / nullif((SELECT customers FROM figures WHERE panel = 'total'), 0) AS customer_share
FROM figures

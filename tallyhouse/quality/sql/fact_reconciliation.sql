-- Rows and money per month: raw, cleaned, and after the join to the product dimension.
WITH lines AS MATERIALIZED (
    SELECT
        row_number() OVER () AS line, sls_prd_key, s, date_trunc('month', order_date)::DATE AS order_month,
        if(isfinite(sales_amount), sales_amount, 0) AS amount
    FROM {sales_before_and_after}
),
joined AS (
    SELECT line, order_month, s, amount, count(*) AS given, sum(amount) AS given_amount, count(product_id) AS matches
    FROM lines LEFT JOIN {gold_dim_products} ON product_number = sls_prd_key
    GROUP BY line, order_month, s, amount
)
SELECT
    order_month,
    count(*) AS lines,
    coalesce(sum(s), 0) AS raw_amount,
    sum(amount) AS silver_amount,
    sum(given)::BIGINT AS fact_rows,
    sum(given_amount) AS fact_amount,
    count(*) FILTER (given > 1) AS multiplied_lines,
    count(*) FILTER (matches = 0) AS unmatched_lines
FROM joined
GROUP BY ALL

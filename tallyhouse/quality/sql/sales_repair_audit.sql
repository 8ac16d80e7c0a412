-- What became of each cleaned field of each sales line.
WITH lines AS {sales_before_and_after},
fields(field, raw, is_null, expected) AS (
    SELECT 'order_date', sls_order_dt, order_date IS NULL, NULL FROM lines
    UNION ALL SELECT 'ship_date', sls_ship_dt, ship_date IS NULL, NULL FROM lines
    UNION ALL SELECT 'due_date', sls_due_dt, due_date IS NULL, NULL FROM lines
    UNION ALL SELECT 'sales_amount', s, sales_amount IS NULL, q * abs(p) FROM lines
    UNION ALL SELECT 'unit_price', p, unit_price IS NULL, NULL FROM lines
)
SELECT
    field,
    CASE
        WHEN raw IS NULL THEN 'missing'
        WHEN raw <= 0 THEN 'not_positive'
        WHEN field LIKE '%date' AND raw NOT BETWEEN 10000000 AND 99999999 THEN 'wrong_length'
        WHEN field LIKE '%date' AND is_null THEN 'impossible'
        WHEN raw <> expected THEN 'mismatch'
        ELSE 'kept'
    END AS outcome,
    count(*) AS lines,
    count(*) FILTER (is_null) AS left_null
FROM fields
GROUP BY ALL

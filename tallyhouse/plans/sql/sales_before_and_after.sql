-- Each raw sales line beside its cleaned values; s and p are its amount and price where they are finite.
WITH lines AS (
    SELECT
        *,
        if(isfinite(sls_sales), sls_sales, NULL) AS s,
        sls_quantity::DOUBLE AS q,
        if(isfinite(sls_price), sls_price, NULL) AS p,
        [
            if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
        ] AS days
    FROM crm_sales_details
)
SELECT
    * EXCLUDE (days),
    days[1] AS order_date,
    days[2] AS ship_date,
    days[3] AS due_date,
    if(s > 0 AND s = coalesce(q * abs(p), s), s, abs(q) * abs(p)) AS sales_amount,
    if(p > 0, p, s / nullif(q, 0)) AS unit_price
FROM lines

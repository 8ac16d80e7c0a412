-- All pairs born on one day whose names are equal, or equal but for one code point of one name.
-- DuckDB's edit distance counts bytes, so the single edit is spelt out instead.
WITH people AS (
    SELECT customer_id, customer_key, birth_date, lower(first_name) AS given, lower(last_name) AS family
    FROM {gold_dim_customers}
    WHERE first_name <> '' AND last_name <> ''
),
pairs AS (
    SELECT
        a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birth_date,
        if(a.given = b.given, a.family, a.given) AS x,
        if(a.given = b.given, b.family, b.given) AS y,
        coalesce(a.customer_key = b.customer_key, false) AS same_key
    FROM people a JOIN people b USING (birth_date)
    WHERE a.customer_id < b.customer_id AND (a.given = b.given OR a.family = b.family)
)
SELECT customer_id_a, customer_id_b, birth_date, (x <> y)::INT AS name_distance, same_key
FROM pairs
WHERE list_bool_or([
    left(x, i) = left(y, i)
        AND (substr(x, i + 2) IN (substr(y, i + 2), substr(y, i + 1)) OR substr(x, i + 1) = substr(y, i + 2))
    FOR i IN range(0, length(x) + 1)
])

WITH people AS (
    SELECT customer_id, date_of_birth, city, nullif(postcode, '') AS postcode,
        translate(
            @upper(first_name) || ' ' || @upper(last_name), (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)
        ) AS name
    FROM silver_customers
    WHERE city <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    levenshtein(a.name, b.name)::INTEGER AS name_distance, coalesce(a.postcode = b.postcode, false) AS same_postcode
FROM people a JOIN people b USING (date_of_birth, city)
WHERE @upper(a.customer_id) < @upper(b.customer_id) AND levenshtein(a.name, b.name) <= 2

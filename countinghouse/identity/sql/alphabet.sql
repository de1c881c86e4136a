-- One byte for each character of the names and cities, because levenshtein counts bytes.
SELECT coalesce(string_agg(letter, '' ORDER BY code), '') AS letters,
    coalesce(string_agg(chr(code), '' ORDER BY code), '') AS bytes
FROM (
    SELECT letter, (row_number() OVER (ORDER BY count(*) DESC, letter))::INTEGER AS code
    FROM (
        SELECT unnest(string_split(concat(@upper(first_name), ' ', @upper(last_name), city), '')) AS letter
        FROM silver_customers
    )
    GROUP BY letter
)

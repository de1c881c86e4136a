WITH cities AS (
    SELECT city, count(*) AS customer_count,
        translate(city, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS spelling
    FROM silver_customers
    WHERE city <> ''
    GROUP BY city
)
SELECT rare.city, rare.customer_count,
    coalesce(first(common.city ORDER BY common.customer_count DESC, common.city), rare.city) AS repaired_city
FROM cities rare
LEFT JOIN cities common
    ON common.customer_count >= 10 * rare.customer_count AND levenshtein(common.spelling, rare.spelling) = 1
GROUP BY rare.city, rare.customer_count

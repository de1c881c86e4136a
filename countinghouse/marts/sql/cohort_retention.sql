WITH joiners AS (
    SELECT CustomerKey, year(customer_since)::INTEGER AS joined_in FROM dim_customer WHERE customer_since IS NOT NULL
), years AS (
    SELECT CustomerKey, joined_in,
        unnest(generate_series(joined_in, greatest(joined_in, last_year))) AS shown
    FROM joiners, (SELECT max(year(day)) AS last_year FROM calendar_transactions)
), active AS (
    SELECT DISTINCT CustomerKey, year(day) AS shown, true AS transacted FROM calendar_transactions
)
SELECT joined_in, (shown - joined_in)::INTEGER AS years_since_joining, count(*) AS cohort_size,
    count(transacted) AS transacting_customers, transacting_customers / cohort_size AS retained_share
FROM years LEFT JOIN active USING (CustomerKey, shown)
GROUP BY joined_in, shown
ORDER BY joined_in, years_since_joining

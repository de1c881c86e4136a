WITH visits AS (
    SELECT month_start, @upper(region) AS region, posting.CustomerKey
    FROM calendar_transactions posting JOIN located_accounts USING (AccountKey)
    WHERE posting.CustomerKey IS NOT NULL
)
SELECT month_start, region, count(*) AS transaction_count, count(DISTINCT CustomerKey) AS active_customers,
    (
        SELECT count(DISTINCT CustomerKey) FROM visits earlier
        WHERE earlier.region IS NOT DISTINCT FROM here.region
            AND datediff('month', earlier.month_start, here.month_start) BETWEEN 0 AND 5
    ) AS active_customers_6m
FROM visits here
GROUP BY month_start, region

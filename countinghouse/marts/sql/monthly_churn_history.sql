WITH visits AS (
    SELECT DISTINCT CustomerKey, month_start AS visited FROM calendar_transactions WHERE CustomerKey IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 MONTH))::DATE AS month_start FROM visits
), standing AS (
    SELECT month_start, CustomerKey, datediff('month', max(visited), month_start) AS silent_months,
        datediff('month', max(visited) FILTER (visited < month_start), month_start) - 1 AS silent_a_month_ago
    FROM months JOIN visits ON visited <= month_start
    GROUP BY month_start, CustomerKey
)
SELECT month_start, count(*) AS customers_seen, count(*) FILTER (silent_months = 0) AS transacting_customers,
    count(*) FILTER (silent_months >= 6) AS churned_customers,
    count(*) FILTER (silent_months = 0 AND silent_a_month_ago >= 6) AS reactivated_customers,
    churned_customers / customers_seen AS churn_rate
FROM standing
GROUP BY month_start
ORDER BY month_start

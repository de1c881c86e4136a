WITH standing AS (
    SELECT EXISTS (FROM fact_complaints WHERE CustomerKey = customer.CustomerKey) AS complained,
        EXISTS (
            FROM calendar_transactions
            WHERE CustomerKey = customer.CustomerKey AND day >= (SELECT cutoff FROM churn_cutoff)
        ) AS stayed
    FROM dim_customer customer
)
SELECT if(complained, 'Has complained', 'Never complained') AS complaint_group, count(*) AS customer_count,
    count(*) FILTER (NOT stayed) AS churned_count, churned_count / customer_count AS churn_rate
FROM standing
GROUP BY complained

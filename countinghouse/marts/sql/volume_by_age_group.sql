SELECT CASE WHEN age >= 65 THEN '65+' WHEN age < 25 THEN 'Under 25' WHEN age IS NULL THEN 'Unknown'
        ELSE format('{}5-{}4', (age - 5) // 10, (age + 5) // 10) END AS age_group,
    count(*) AS transaction_count, sum(Amount) AS total_transaction_amount
FROM fact_transactions JOIN dim_customer USING (CustomerKey)
GROUP BY ALL
ORDER BY transaction_count DESC

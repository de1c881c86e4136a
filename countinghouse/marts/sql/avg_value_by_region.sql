SELECT min(region) AS region, sum(Amount)::DOUBLE / count(Amount) AS avg_transaction_value,
    count(*) AS transaction_count
FROM fact_transactions JOIN located_accounts USING (AccountKey)
WHERE BranchKey IS NOT NULL
GROUP BY @upper(region)
ORDER BY avg_transaction_value DESC
